"""Jobs that rebuild one warehouse table from a market's inputs and return it from storage.

To rebuild all tables together with shared intermediate results, use `staymart.plans.refresh`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from staymart.operators.ranking import number_rows
from staymart.sources.market import Market
from staymart.sources.store import (
    DATAMART,
    DATAWAREHOUSE,
    QUARANTINE,
    Warehouse,
    publish,
)
from staymart.warehouse import corrected, marts, staging, star
from staymart.warehouse.current import load_current_rows
from staymart.warehouse.marts import NEIGHBOURHOOD, PROPERTY, Grain


def _stage(table_name: str, market: Market) -> DataFrame:
    landing = market.landing(staging.STAGING_TABLES[table_name])
    return staging.load(table_name, landing, Warehouse.of(market.spark))


def _activity(market: Market, grain: Grain) -> DataFrame:
    return marts.activity(star.dim_listing(market.snapshots), grain)


def _hosts_and_prices(market: Market, grain: Grain) -> DataFrame:
    weighted = marts.build_weighted_listings(market.snapshots, market.codes)
    return marts.hosts_and_prices(weighted, _activity(market, grain), grain)


def _monthly_report(market: Market, grain: Grain) -> DataFrame:
    weighted = marts.build_weighted_listings(market.snapshots, market.codes)
    statistics = marts.star_statistics(weighted, grain)
    return marts.monthly_report(statistics, _activity(market, grain), grain)


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing files with their sizes and matching sources."""
    return Market(spark, data_dir).landing().manifest()


def staging_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly listing files as typed rows, each tagged with its file's month."""
    return _stage("staging_listing", Market(spark, data_dir))


def staging_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw lookup of LGA codes and names."""
    return _stage("staging_code", Market(spark, data_dir))


def staging_suburb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw LGA-to-suburb mapping."""
    return _stage("staging_suburb", Market(spark, data_dir))


def staging_g01(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the census counts by sex and age band."""
    return _stage("staging_g01", Market(spark, data_dir))


def staging_g02(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the census medians and averages, rounded to integers."""
    return _stage("staging_g02", Market(spark, data_dir))


def dim_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the listing dimension, one row per listing snapshot."""
    df = star.dim_listing(Market(spark, data_dir).snapshots)
    return publish(df, DATAWAREHOUSE, "dim_listing")


def dim_hosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the host dimension and write malformed `host_since` dates to the quarantine layer."""
    snapshots = Market(spark, data_dir).snapshots
    warehouse = Warehouse.of(spark)
    warehouse.table(QUARANTINE, "join_dates").replace(
        star.unreadable_join_dates(snapshots)
    )
    return warehouse.table(DATAWAREHOUSE, "dim_hosting").replace(
        star.dim_hosting(snapshots)
    )


def dim_lga(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension of LGAs and their suburbs."""
    market = Market(spark, data_dir)
    return publish(star.dim_lga(market.codes, market.suburbs), DATAWAREHOUSE, "dim_lga")


def dim_censusg01(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the population dimension, keyed by unprefixed LGA code."""
    df = star.dim_census(Market(spark, data_dir).population)
    return publish(df, DATAWAREHOUSE, "dim_censusg01")


def dim_censusg02(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the census medians dimension, keyed by unprefixed LGA code."""
    df = star.dim_census(Market(spark, data_dir).medians)
    return publish(df, DATAWAREHOUSE, "dim_censusg02")


def fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table that links listings to their hosts and LGAs."""
    market = Market(spark, data_dir)
    df = star.fact_table(star.listing_links(market.snapshots, market.codes))
    return publish(df, DATAWAREHOUSE, "fact_table")


def preview_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table and return five stored rows as a sanity check."""
    return fact_table(spark, data_dir).limit(5)


def dm_superhost_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish host counts and join-weighted price statistics per neighbourhood and month."""
    df = _hosts_and_prices(Market(spark, data_dir), NEIGHBOURHOOD)
    return publish(df, DATAMART, "dm_superhost_price")


def total_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish snapshot counts and booked nights per neighbourhood and month."""
    df = marts.stays(_activity(Market(spark, data_dir), NEIGHBOURHOOD), NEIGHBOURHOOD)
    return publish(df, DATAMART, "total_stays")


def percent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the change in active and inactive supply per neighbourhood and month."""
    df = marts.supply_changes(
        _activity(Market(spark, data_dir), NEIGHBOURHOOD), NEIGHBOURHOOD
    )
    return publish(df, DATAMART, "percent_change")


def est_rev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish estimated revenue per neighbourhood and month."""
    df = marts.estimated_revenue(
        _activity(Market(spark, data_dir), NEIGHBOURHOOD), NEIGHBOURHOOD
    )
    return publish(df, DATAMART, "est_rev")


def dm_listing_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the final mart of monthly metrics per neighbourhood."""
    df = _monthly_report(Market(spark, data_dir), NEIGHBOURHOOD)
    return publish(df, DATAMART, "dm_listing_neighbourhood")


def dm_superhost_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish host counts and join-weighted price statistics per property segment and month."""
    df = _hosts_and_prices(Market(spark, data_dir), PROPERTY)
    return publish(df, DATAMART, "dm_superhost_score")


def property_total_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish snapshot counts and booked nights per property segment and month."""
    df = marts.stays(_activity(Market(spark, data_dir), PROPERTY), PROPERTY)
    return publish(df, DATAMART, "property_total_stays")


def property_percent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the change in active and inactive supply per property segment and month."""
    df = marts.supply_changes(_activity(Market(spark, data_dir), PROPERTY), PROPERTY)
    return publish(df, DATAMART, "property_percent_change")


def property_est_rev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish estimated revenue per property segment and month."""
    df = marts.estimated_revenue(_activity(Market(spark, data_dir), PROPERTY), PROPERTY)
    return publish(df, DATAMART, "property_est_rev")


def dm_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the final mart of monthly metrics per property segment."""
    return publish(
        _monthly_report(Market(spark, data_dir), PROPERTY), DATAMART, "dm_property_type"
    )


def sorted_property_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the property mart and return it with row numbers, sorted by key with nulls last."""
    sort_cols = [asc_nulls_last(key) for key in PROPERTY.keys]
    return number_rows(dm_property_type(spark, data_dir), sort_cols, "row_no").orderBy(
        "row_no"
    )


def dm_host_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the final mart of host counts and revenue per month and host LGA."""
    market = Market(spark, data_dir)
    warehouse = Warehouse.of(spark)
    lga_df = star.dim_lga(market.codes, market.suburbs)
    df = marts.host_report(
        star.dim_listing(market.snapshots),
        star.dim_hosting(market.snapshots),
        warehouse.table(DATAWAREHOUSE, "dim_lga").replace(lga_df),
    )
    return warehouse.table(DATAMART, "dm_host_neighbourhood").replace(df)


def corrected_neighbourhood_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the neighbourhood mart using deduplicated listings and calendar months."""
    df = corrected.monthly_report(load_current_rows(spark, data_dir), NEIGHBOURHOOD)
    return publish(df, DATAMART, "corrected_neighbourhood_mart")


def corrected_property_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the property mart using deduplicated listings and calendar months."""
    df = corrected.monthly_report(load_current_rows(spark, data_dir), PROPERTY)
    return publish(df, DATAMART, "corrected_property_mart")


def corrected_host_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the host mart with suburbs resolved to LGAs and no double-counted revenue."""
    current_df = load_current_rows(spark, data_dir)
    market = Market(spark, data_dir)
    df = corrected.host_report(current_df, market.codes, market.suburbs)
    return publish(df, DATAMART, "corrected_host_mart")


def monthly_listing_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact table of booked nights and revenue per listing and month."""
    current_df = load_current_rows(spark, data_dir)
    market = Market(spark, data_dir)
    df = corrected.monthly_listing_fact(current_df, market.codes)
    return publish(
        df, DATAWAREHOUSE, "monthly_listing_fact", partition_by="month_start"
    )
