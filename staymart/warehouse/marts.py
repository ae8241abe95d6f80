"""Monthly data marts by neighbourhood, property segment and host LGA.

The metrics are defined as aggregates over the star schema joined on ids alone. The dimensions hold
one row per listing snapshot, so that join fans out each snapshot by its listing's fact row count
times its host's snapshot count: a host with n snapshots yields n * n rows. The join is never run.
Instead, each snapshot is weighted by its fan-out, which gives the same results in linear time (Yan
and Larson, "Eager Aggregation and Lazy Aggregation", VLDB 1995).

The definitions have quirks that consumers rely on; the README lists them. `corrected` has the same
marts without them.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    lag,
    lit,
    try_divide,
    when,
)

from staymart.functions.measures import (
    booked_nights,
    exact_revenue,
    is_superhost,
    if_active,
    is_active,
    is_inactive,
)
from staymart.functions.ratios import (
    WIDE_INTEGER,
    percent_text,
    percentage,
    rounded_ratio,
)
from staymart.operators.joins import (
    left_join,
    salted_left_join_materialised,
    is_hot_key,
    union_by_name,
)
from staymart.sources.scratch import materialise
from staymart.warehouse import star
from staymart.warehouse.summary import summarise


@dataclass(frozen=True)
class Grain:
    """A monthly mart's grouping columns, and whether the month comes first in its price tables."""

    entity: tuple[str, ...]
    month_first: bool

    @property
    def keys(self) -> list[str]:
        return [*self.entity, "month_year"]

    @property
    def heading(self) -> list[str]:
        return ["month_year", *self.entity] if self.month_first else self.keys

    @property
    def report_heading(self) -> list[str]:
        columns = self.heading
        columns.insert(columns.index("month_year") + 1, "total_listings")
        return columns


NEIGHBOURHOOD = Grain(("listing_neighbourhood",), month_first=False)
PROPERTY = Grain(("property_type", "room_type", "accommodates"), month_first=True)

STATES = ("active", "inactive")

# Output column names of the published marts. Each price column maps to its source statistic.
PRICE_COLUMNS = {
    "true_min_price_active_listings": "min_price",
    "true_max_price_active_listings": "max_price",
    "true_avg_price_active_listings": "avg_price",
    "true_median_price_active_listings": "median_price",
}
RATING_COLUMN = "true_avg_review_score_rating"
HOST_COLUMNS = ["total_distinct_hosts", "total_superhost_count"]
CHANGE_COLUMNS = ["percentage_change_active", "percentage_change_inactive"]


def _key_counts(host_counts: DataFrame, links: DataFrame) -> DataFrame:
    """Union the per-host `host_rows` counts with the per-listing `fact_rows` counts."""
    # Most listings have one fact row and need no entry, unless they are hot keys that need salting.
    listing_counts = (
        links.groupBy("listing_id")
        .agg(F.count("*").alias("fact_rows"), F.sum("readings").alias("readings"))
        .filter((col("fact_rows") > 1) | is_hot_key("readings"))
    )
    return union_by_name([host_counts, listing_counts])


def _apply_join_weights(listings: DataFrame, key_counts: DataFrame) -> DataFrame:
    has_id = col("listing_id").isNotNull()
    has_host = col("host_id").isNotNull()
    columns = {
        name: col(name) for name in ("host_id", *NEIGHBOURHOOD.entity, *PROPERTY.keys)
    }
    columns["price"] = if_active(col("price"))
    columns["rating"] = if_active(col("review_scores_rating"))
    counts = materialise(key_counts)
    listing_counts = counts.select("listing_id", "fact_rows", "readings").filter(
        col("fact_rows") > 0
    )
    host_counts = counts.select("host_id", "host_rows", "badge_rows").filter(
        col("host_rows") > 0
    )
    df = salted_left_join_materialised(
        listings, listing_counts, ["listing_id"], "readings"
    )
    df = salted_left_join_materialised(df, host_counts, ["host_id"], "host_rows")
    fact_rows = coalesce("fact_rows", lit(1)).cast(WIDE_INTEGER)
    return df.select(
        *(when(has_id, column).alias(name) for name, column in columns.items()),
        (fact_rows * when(has_host, col("host_rows")).otherwise(1)).alias("weight"),
        (has_host & (col("badge_rows") > 0)).alias("superhost"),
        (~has_host | (col("badge_rows") < col("host_rows"))).alias("ever_other"),
    )


def weighted_listings(
    listings: DataFrame, hosting: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each snapshot with its star join fan-out as `weight` and superhost history flags.

    `price` and `rating` are null unless the listing is active. A null host id matches no host row.
    A null listing id matches nothing at all, which leaves a row with all attributes null.
    """
    host_counts = hosting.groupBy("host_id").agg(
        F.count("*").alias("host_rows"), count_if(is_superhost()).alias("badge_rows")
    )
    return _apply_join_weights(listings, _key_counts(host_counts, links))


def count_keys(snapshots: DataFrame, codes: DataFrame) -> DataFrame:
    """Count rows per host and listing join key, using one scan and a shared pre-aggregation."""
    superhost_flag = is_superhost().alias("badge")
    count = col("count")
    counts = snapshots.groupBy(
        "listing_id", "host_id", "listing_neighbourhood", superhost_flag
    ).count()
    superhost_rows = F.sum(count * col("badge").cast("int")).alias("badge_rows")
    host_counts = counts.groupBy("host_id").agg(
        F.sum(count).alias("host_rows"), superhost_rows
    )
    return _key_counts(host_counts, star.listing_links(counts, codes, F.sum(count)))


def build_weighted_listings(snapshots: DataFrame, codes: DataFrame) -> DataFrame:
    """Compute `weighted_listings` directly from snapshots, without a stored star schema."""
    return _apply_join_weights(
        star.dim_listing(snapshots), count_keys(snapshots, codes)
    )


def star_statistics(weighted: DataFrame, grain: Grain) -> DataFrame:
    """Compute the star join metrics: host counts, and prices and ratings of active listings.

    If a group has any host that was ever a non-superhost, its superhost count increases by one.
    """
    summary = summarise(weighted, grain.keys, others=col("ever_other").cast("int"))
    superhost_count = col("superhosts") + (col("others") > 0).cast("int")
    return summary.select(
        *grain.keys,
        col("hosts").alias("total_distinct_hosts"),
        superhost_count.alias("total_superhost_count"),
        *(col(statistic).alias(name) for name, statistic in PRICE_COLUMNS.items()),
        col("avg_rating").alias(RATING_COLUMN),
    )


def activity(listings: DataFrame, grain: Grain) -> DataFrame:
    """Compute all unweighted metrics in one aggregation. Spark prunes any that go unused."""
    totals = listings.groupBy(*grain.keys).agg(
        F.count("*").alias("readings"),
        count_distinct("listing_id").alias("total_listings"),
        count_if(is_active()).alias("total_active_listings"),
        count_if(is_inactive()).alias("total_inactive_listings"),
        F.sum(if_active(booked_nights())).alias("total_number_of_stays"),
        F.sum(exact_revenue()).alias("rev"),
    )
    revenue_per_listing = try_divide(col("rev").cast("double"), "total_listings")
    return totals.withColumn("avg_rev", revenue_per_listing)


def _with_activity(
    statistics: DataFrame, monthly: DataFrame, grain: Grain
) -> DataFrame:
    """Left join activity metrics. The row for null listing ids has none, so it gets 0 listings."""
    return left_join(statistics, monthly, grain.keys).fillna({"total_listings": 0})


def hosts_and_prices(
    weighted: DataFrame, monthly: DataFrame, grain: Grain
) -> DataFrame:
    """Return listing, host and superhost counts with price and rating statistics.

    Here and in the functions below, `monthly` is the output of `activity` for the same grain.
    """
    rate = rounded_ratio(
        col("total_superhost_count") * 100, col("total_distinct_hosts")
    )
    return _with_activity(star_statistics(weighted, grain), monthly, grain).select(
        rate.alias("superhost_rate"),
        *grain.heading,
        "total_listings",
        *HOST_COLUMNS,
        *PRICE_COLUMNS,
        RATING_COLUMN,
    )


def stays(monthly: DataFrame, grain: Grain) -> DataFrame:
    """Return booked nights of active listings. Here `total_listings` counts snapshots, not ids."""
    snapshot_count = col("readings").alias("total_listings")
    return monthly.select(*grain.keys, snapshot_count, "total_number_of_stays")


def _with_changes(monthly: DataFrame, grain: Grain) -> DataFrame:
    window = Window.partitionBy(*grain.entity).orderBy("month_year")
    count_cols = [f"total_{state}_listings" for state in STATES]
    lag_cols = {
        f"previous_{count_col}": lag(count_col).over(window) for count_col in count_cols
    }
    change_cols = {
        change_col: percent_text(col(count_col) - col(lag_col), col(lag_col))
        for change_col, count_col, lag_col in zip(CHANGE_COLUMNS, count_cols, lag_cols)
    }
    return monthly.withColumns(lag_cols).withColumns(change_cols)


def supply_changes(monthly: DataFrame, grain: Grain) -> DataFrame:
    """Compare active and inactive snapshot counts with the previous row, sorting months as text."""
    counts = monthly.select(
        *grain.keys, "total_active_listings", "total_inactive_listings"
    )
    return _with_changes(counts, grain)


def estimated_revenue(monthly: DataFrame, grain: Grain) -> DataFrame:
    """Return revenue in total and per distinct listing, including inactive snapshots."""
    return monthly.select(
        *grain.heading, "total_listings", col("rev").cast("bigint"), "avg_rev"
    )


def monthly_report(
    statistics: DataFrame, monthly: DataFrame, grain: Grain
) -> DataFrame:
    """Build a final mart from `star_statistics` plus active rate, changes, stays and revenue.

    The added metrics are null for groups with a null key.
    """
    keys_not_null = expr(" AND ".join(f"{key} IS NOT NULL" for key in grain.keys))
    active_rate = percentage(col("total_active_listings"), col("total_listings"))
    unweighted_cols = *CHANGE_COLUMNS, "total_number_of_stays", "avg_rev"
    statistics = statistics.select(
        *grain.keys, *PRICE_COLUMNS, *HOST_COLUMNS, RATING_COLUMN
    )
    return _with_activity(statistics, _with_changes(monthly, grain), grain).select(
        *grain.report_heading,
        when(keys_not_null, active_rate).alias("active_listings_rate"),
        *PRICE_COLUMNS,
        *HOST_COLUMNS,
        RATING_COLUMN,
        *(when(keys_not_null, col(name)).alias(name) for name in unweighted_cols),
    )


def host_report(listings: DataFrame, hosting: DataFrame, areas: DataFrame) -> DataFrame:
    """Build the final mart of host counts and revenue per month and host LGA.

    A host's revenue counts towards every LGA that ever matched their `host_neighbourhood`, once per
    matching snapshot and per suburb of that LGA. Both sides are pre-aggregated by host before the
    join, so even the largest host contributes only months * LGAs rows.
    """
    suburb_counts = (
        areas.filter(col("lga_name").isNotNull()).groupBy("lga_name").count()
    )
    suburb_counts = suburb_counts.withColumn("host_neighbourhood", col("lga_name"))
    host_lga_weights = (
        left_join(hosting, suburb_counts, ["host_neighbourhood"])
        .groupBy("host_id", "lga_name")
        .agg(F.sum(coalesce("count", lit(1))).alias("repeats"))
    )
    active_revenue = F.sum(if_active(exact_revenue())).alias("earned")
    host_revenue = listings.groupBy("host_id", "month_year").agg(active_revenue)
    totals = (
        host_revenue.join(host_lga_weights, "host_id", "left")
        .groupBy("month_year", "lga_name")
        .agg(
            F.count("host_id").alias("unique_hosts"),
            F.sum(col("earned") * coalesce("repeats", lit(1))).alias(
                "estimated_revenue"
            ),
        )
    )
    return with_revenue_per_host(totals)


def with_revenue_per_host(totals: DataFrame) -> DataFrame:
    """Add `estimated_revenue_per_host`, rounded to two decimal places."""
    revenue_per_host = rounded_ratio(col("estimated_revenue"), col("unique_hosts"))
    return totals.withColumn("estimated_revenue_per_host", revenue_per_host)
