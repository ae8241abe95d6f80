"""Entry points for the market analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from staymart.analytics import census, hosts, identity, lifecycle, sampling, supply
from staymart.sources.market import Market
from staymart.sources.store import DATAMART, publish
from staymart.warehouse.current import load_current_rows


def lga_market_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of each LGA's short-stay market relative to its population."""
    current = load_current_rows(spark, data_dir)
    market = Market(spark, data_dir)
    return census.compute_market_profile(
        current, market.codes, market.population, market.medians
    )


def best_worst_lga_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare resident ages in the LGAs with the highest and lowest revenue per active listing."""
    current = load_current_rows(spark, data_dir)
    market = Market(spark, data_dir)
    return census.compare_best_worst_demographics(
        current, market.codes, market.population
    )


def mortgage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each LGA's share of single-listing hosts whose revenue covers the median mortgage."""
    current = load_current_rows(spark, data_dir)
    market = Market(spark, data_dir)
    return census.compute_mortgage_coverage(current, market.codes, market.medians)


def short_stay_rent_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare short-stay revenue with the median long-term rent per LGA and month."""
    current = load_current_rows(spark, data_dir)
    market = Market(spark, data_dir)
    return census.compute_rent_premium(current, market.codes, market.medians)


def census_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate census medians with median nightly prices across LGAs."""
    current = load_current_rows(spark, data_dir)
    market = Market(spark, data_dir)
    return census.compute_price_correlation(current, market.codes, market.medians)


def host_lga_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue flows from listing LGAs to the LGAs where their hosts live."""
    current = load_current_rows(spark, data_dir)
    market = Market(spark, data_dir)
    return hosts.compute_lga_flows(current, market.codes, market.suburbs)


def top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hosts by revenue per neighbourhood and month."""
    return hosts.get_top_hosts(load_current_rows(spark, data_dir))


def host_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each neighbourhood's supply is among hosts."""
    return hosts.compute_concentration(load_current_rows(spark, data_dir))


def superhost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices, booked nights and review scores by superhost status."""
    return hosts.compare_superhosts(load_current_rows(spark, data_dir))


def host_vintage_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare host performance by the year hosts joined."""
    return hosts.compute_vintage_performance(load_current_rows(spark, data_dir))


def host_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's monthly revenue trend."""
    return hosts.compute_revenue_trend(load_current_rows(spark, data_dir))


def best_listing_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighbourhoods by average revenue and find the most booked listing type in each."""
    return supply.get_best_listing_types(load_current_rows(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a supply and revenue cube for dashboard drill-downs."""
    return supply.build_revenue_cube(load_current_rows(spark, data_dir))


def comparable_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's price with its peer group and flag outliers."""
    return supply.compute_price_positions(load_current_rows(spark, data_dir))


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing churn per neighbourhood and month."""
    return lifecycle.compute_churn(load_current_rows(spark, data_dir))


def listing_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new listings."""
    return lifecycle.compute_cohort_retention(load_current_rows(spark, data_dir))


def review_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare new review counts with the demand implied by blocked nights."""
    return lifecycle.review_velocity(load_current_rows(spark, data_dir))


def revenue_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each neighbourhood's revenue change to prices, bookings and listing churn."""
    return lifecycle.compute_revenue_bridge(load_current_rows(spark, data_dir))


def relisted_listing_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify properties that were relisted under a new id."""
    return identity.match_relistings(load_current_rows(spark, data_dir))


def listing_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each listing to the property's original id and first month on the market."""
    return identity.build_listing_lineage(load_current_rows(spark, data_dir))


def host_transfer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group host accounts that probably belong to the same operator."""
    return identity.find_transfer_networks(Market(spark, data_dir).snapshots)


def stratified_listing_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a 10% sample of each neighbourhood's listings, with full history, for exploration."""
    sampled_listings, panel = sampling.draw_stratified_sample(
        Market(spark, data_dir).snapshots
    )
    publish(panel, DATAMART, "listing_sample")
    return sampled_listings
