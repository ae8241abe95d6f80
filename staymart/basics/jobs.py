"""Single-step reports that each run one warehouse scan, conversion, join or measure in isolation.

They apply the same functions as the warehouse tables to the full input. Only `replace_table` and
`preview_limit` write tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    lag,
    lit,
    lower,
    nullif,
    substring,
    when,
)

from staymart.functions import measures, parsing, ratios
from staymart.functions.measures import booked_nights, if_active
from staymart.operators.joins import left_join, union_by_name
from staymart.operators.quantiles import MEDIAN, with_cumulative_weights, quantile
from staymart.sources.landing import LISTINGS, SOURCES
from staymart.sources.market import Market
from staymart.sources.store import DATAMART, DATAWAREHOUSE, publish
from staymart.warehouse import marts, star
from staymart.warehouse.current import REVENUE_INPUTS, load_current_rows

ROOM_TYPE_GRAIN = marts.Grain(("room_type",), month_first=False)


def _read_listing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Market(spark, data_dir).landing(LISTINGS).read(LISTINGS)


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_listing(Market(spark, data_dir).snapshots)


def _select_from_snapshots(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return Market(spark, data_dir).snapshots.select(
        "listing_id", "month_year", *aliased_cols
    )


def _aggregate_by_room_type(
    spark: SparkSession, data_dir: str, **aggregates: Column
) -> DataFrame:
    aliased_cols = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        Market(spark, data_dir)
        .snapshots.groupBy(*ROOM_TYPE_GRAIN.keys)
        .agg(*aliased_cols)
    )


def _compute_room_activity(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return marts.activity(_listings(spark, data_dir), ROOM_TYPE_GRAIN).select(
        *ROOM_TYPE_GRAIN.keys, *columns
    )


def _compute_room_supply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.supply_changes(
        marts.activity(_listings(spark, data_dir), ROOM_TYPE_GRAIN), ROOM_TYPE_GRAIN
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listing CSV records as raw string fields."""
    return Market(spark, data_dir).landing(LISTINGS).read_verbatim(LISTINGS)


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listing records with null tokens converted to null."""
    return _read_listing_records(spark, data_dir)


def pattern_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each file matched by each source's path pattern."""
    landing = Market(spark, data_dir).landing()
    source_dfs = (
        landing.read_verbatim(source).select(
            lit(source.name).alias("source_name"), "file_path"
        )
        for source in SOURCES
    )
    return union_by_name(source_dfs).groupBy("source_name", "file_path").count()


def file_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing record's month from its file name."""
    records = _read_listing_records(spark, data_dir)
    return records.select(
        "file_path", "listing_id", parsing.extract_file_month().alias("month_year")
    )


def positional_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select fields 1, 4, 9 and 13 under their schema names, ignoring the file header."""
    column_names = (LISTINGS.layout.names[position - 1] for position in (1, 4, 9, 13))
    return _read_listing_records(spark, data_dir).select(*column_names)


def typed_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw price with its integer value, which is null if the price is malformed."""
    raw_price = col("price")
    price = when(
        ~parsing.is_malformed_number(raw_price), parsing.whole_number(raw_price)
    )
    records = _read_listing_records(spark, data_dir)
    return records.select(
        "listing_id", raw_price.alias("price_text"), price.alias("price")
    )


def project_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing dimension with derived revenue as the first column."""
    return _listings(spark, data_dir).select(measures.revenue().alias("revenue"), "*")


def conditional_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot row's active price and earned revenue using its availability flag."""
    active_price = if_active(col("price"))
    earned_revenue = measures.earned_revenue()
    return _select_from_snapshots(
        spark, data_dir, active_price=active_price, earned_revenue=earned_revenue
    )


def lower_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowercased listing and host neighbourhoods used as join keys."""
    listing_neighbourhood = lower("listing_neighbourhood")
    host_neighbourhood = lower("host_neighbourhood")
    return _select_from_snapshots(
        spark, data_dir, place=listing_neighbourhood, home=host_neighbourhood
    )


def substring_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month and year substrings from each snapshot row's month label."""
    month = substring("month_year", 1, 2)
    year = substring("month_year", 4, 4)
    return _select_from_snapshots(spark, data_dir, month_text=month, year_text=year)


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw `host_since` value with its parsed date."""
    raw_date = col("host_since")
    return _select_from_snapshots(
        spark, data_dir, host_since=raw_date, joined=parsing.day_first_date(raw_date)
    )


def arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute booked nights and revenue per snapshot row, without clamping out-of-range values."""
    return _select_from_snapshots(
        spark, data_dir, booked_nights=booked_nights(), revenue=measures.revenue()
    )


def null_if_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot row's price per guest, or null if `accommodates` is zero."""
    price_per_guest = col("price") / nullif(col("accommodates"), lit(0))
    return _select_from_snapshots(spark, data_dir, price_per_guest=price_per_guest)


def join_case_insensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join snapshot rows to all matching LGA codes by neighbourhood name, ignoring case."""
    market = Market(spark, data_dir)
    lga_lookup = market.codes.select(
        lower("lga_name").alias("listing_neighbourhood"), "lga_code"
    )
    join_keys = ["listing_neighbourhood"]
    joined_df = left_join(
        star.dim_listing(market.snapshots),
        lga_lookup.dropna(subset=join_keys),
        join_keys,
    )
    return joined_df.select("listing_id", "month_year", *join_keys, "lga_code")


def join_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join fact rows to all matching census rows by LGA code, adding median age and rent."""
    market = Market(spark, data_dir)
    census = star.dim_census(market.medians).select(
        col("clean_lga_code").alias("lga_code"), "median_age", "median_rent_weekly"
    )
    fact = star.fact_table(star.listing_links(market.snapshots, market.codes))
    return left_join(fact, census.dropna(subset=["lga_code"]), ["lga_code"])


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per host and month in the star join of fact, listing and host tables."""
    market = Market(spark, data_dir)
    by_host_month = marts.build_weighted_listings(
        market.snapshots, market.codes
    ).groupBy("host_id", "month_year")
    return by_host_month.agg(F.sum("weight").alias("joined_rows")).dropna(
        subset=["month_year"]
    )


def join_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join stays to revenue on the property grain's composite key; null keys never match."""
    grain = marts.PROPERTY
    monthly_activity = marts.activity(_listings(spark, data_dir), grain)
    revenue = marts.estimated_revenue(monthly_activity, grain).select(
        *grain.keys, "rev"
    )
    return marts.stays(monthly_activity, grain).join(revenue, grain.keys, "left")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of listing, host and neighbourhood across all snapshots."""
    listings = _listings(spark, data_dir)
    return listings.select("listing_id", "host_id", "listing_neighbourhood").distinct()


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshot rows per room type and month."""
    return _compute_room_activity(spark, data_dir, "readings")


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct listings and hosts per room type and month."""
    listing_count = F.count_distinct("listing_id")
    host_count = F.count_distinct("host_id")
    return _aggregate_by_room_type(
        spark, data_dir, listings=listing_count, hosts=host_count
    )


def count_distinct_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct hosts and superhosts per room type and month, as the published marts do."""
    market = Market(spark, data_dir)
    weighted_listings = marts.build_weighted_listings(market.snapshots, market.codes)
    return marts.star_statistics(weighted_listings, ROOM_TYPE_GRAIN).select(
        *ROOM_TYPE_GRAIN.keys, *marts.HOST_COLUMNS
    )


def count_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and inactive snapshot rows per room type and month."""
    return _compute_room_activity(
        spark, data_dir, "total_active_listings", "total_inactive_listings"
    )


def min_max_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum price of active listings per room type and month."""
    active_price = if_active(col("price"))
    return _aggregate_by_room_type(
        spark, data_dir, min_price=F.min(active_price), max_price=F.max(active_price)
    )


def avg_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean price and rating of active listings per room type and month."""
    avg_price, avg_rating = (
        avg(if_active(col(name))) for name in ("price", "review_scores_rating")
    )
    return _aggregate_by_room_type(
        spark, data_dir, avg_price=avg_price, avg_rating=avg_rating
    )


def median_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact, unweighted median price of active listings per room type and month."""
    listings = _listings(spark, data_dir).withColumn("price", if_active(col("price")))
    histogram = with_cumulative_weights(
        listings.groupBy(*ROOM_TYPE_GRAIN.keys, "price").count(),
        ROOM_TYPE_GRAIN.keys,
        "price",
        "count",
    )
    return histogram.groupBy(*ROOM_TYPE_GRAIN.keys).agg(
        quantile("price", MEDIAN).alias("median_price")
    )


def sum_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the booked nights of active listings per room type and month."""
    return _compute_room_activity(spark, data_dir, "total_number_of_stays")


def sum_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per room type and month."""
    return _compute_room_activity(spark, data_dir, col("rev").cast("bigint"))


def aggregate_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active rows as a percentage of distinct listings; over 100 indicates duplicates."""
    rate = ratios.percentage(col("total_active_listings"), col("total_listings"))
    return _compute_room_activity(spark, data_dir, rate.alias("active_listings_rate"))


def round_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per snapshot row by room type and month, rounded exactly to cents."""
    revenue_per_row = ratios.rounded_ratio(col("rev"), col("readings"))
    return _compute_room_activity(
        spark, data_dir, revenue_per_row.alias("revenue_per_reading")
    )


def concat_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the share of active snapshot rows per room type and month as a percentage string."""
    active_share = ratios.percent_text(col("total_active_listings"), col("readings"))
    return _compute_room_activity(spark, data_dir, active_share.alias("active_share"))


def alias_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per listing by room type and month, with its lag in month label order."""
    revenue = marts.estimated_revenue(
        marts.activity(_listings(spark, data_dir), ROOM_TYPE_GRAIN), ROOM_TYPE_GRAIN
    )
    label_window = Window.partitionBy(*ROOM_TYPE_GRAIN.entity).orderBy("month_year")
    return revenue.withColumn("previous_avg_rev", lag("avg_rev").over(label_window))


def cte_compose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hosts by their number of snapshot rows, which is the weight of each of those rows."""
    rows_with_host = Market(spark, data_dir).snapshots.filter(
        col("host_id").isNotNull()
    )
    host_row_counts = rows_with_host.groupBy("host_id").agg(
        count("*").alias("readings")
    )
    return host_row_counts.groupBy("readings").agg(count("*").alias("hosts"))


def lag_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room type's monthly counts with the lagged counts used by the marts."""
    return _compute_room_supply_changes(spark, data_dir).drop(*marts.CHANGE_COLUMNS)


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the period-over-period percent change in active and inactive counts per room type."""
    return _compute_room_supply_changes(spark, data_dir).select(
        *ROOM_TYPE_GRAIN.keys, *marts.CHANGE_COLUMNS
    )


def order_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays per room type and month in report order: string keys ascending, nulls last."""
    stays = marts.stays(
        marts.activity(_listings(spark, data_dir), ROOM_TYPE_GRAIN), ROOM_TYPE_GRAIN
    )
    return stays.orderBy(*(asc_nulls_last(key) for key in ROOM_TYPE_GRAIN.keys))


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current price and availability per listing and month, and read the table back."""
    df = load_current_rows(spark, data_dir).select(*REVENUE_INPUTS).drop("month")
    return publish(df, DATAWAREHOUSE, "current_offers")


def preview_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stays per room type and month, and return the first five rows in report order."""
    published_df = publish(order_by(spark, data_dir), DATAMART, "room_type_stays")
    return published_df.orderBy(
        *(asc_nulls_last(key) for key in ROOM_TYPE_GRAIN.keys)
    ).limit(5)
