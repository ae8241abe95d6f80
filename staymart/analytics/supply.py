"""Supply and revenue analytics: top listing types, peer price comparison and a revenue cube."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    getbit,
    grouping_id,
    lit,
    sequence,
    struct,
    when,
)

from staymart.functions.measures import (
    booked_nights,
    earned_revenue,
    is_active,
    is_active_with_valid_price,
    revenue,
)
from staymart.functions.months import month_label, year_of
from staymart.operators.joins import salted_left_join, union_by_name
from staymart.operators.quantiles import MEDIAN, with_cumulative_weights, quantile
from staymart.operators.ranking import number_rows
from staymart.sources.scratch import materialise
from staymart.warehouse.current import KEY, REVENUE_INPUTS, CurrentRows
from staymart.warehouse.marts import PROPERTY

PEER_GROUP_KEYS = ["month_year", "listing_neighbourhood", "room_type", "accommodates"]
CUBE_DIMENSIONS = ["listing_neighbourhood", "room_type", "month_year"]


def get_best_listing_types(current_rows: CurrentRows) -> DataFrame:
    """Rank neighbourhoods by mean revenue and return the most booked listing type in each."""
    neighbourhood_col = "listing_neighbourhood"
    type_cols = PROPERTY.entity
    type_totals = (
        current_rows.select(neighbourhood_col, *type_cols, *REVENUE_INPUTS)
        .filter(
            is_active() & col(neighbourhood_col).isNotNull() & revenue().isNotNull()
        )
        .groupBy(neighbourhood_col, *type_cols)
        .agg(
            F.sum(booked_nights()).alias("nights"),
            F.sum(revenue()).alias("revenue"),
            count("*").alias("count"),
        )
    )
    nulls_last_keys = (key for name in type_cols for key in (col(name).isNull(), name))
    top_type = F.min(struct(-col("nights"), *nulls_last_keys))
    neighbourhood_stats = type_totals.groupBy(neighbourhood_col).agg(
        (F.sum("revenue") / F.sum("count")).alias("avg_revenue"),
        *(top_type[name].alias(name) for name in type_cols),
        F.max("nights").alias("total_number_of_stays"),
    )
    rank = (
        F.min("position").over(Window.partitionBy("avg_revenue")).alias("revenue_rank")
    )
    numbered_df = number_rows(neighbourhood_stats, [desc("avg_revenue")], "position")
    return numbered_df.select(
        neighbourhood_col, "avg_revenue", rank, *type_cols, "total_number_of_stays"
    )


def compute_price_positions(current_rows: CurrentRows) -> DataFrame:
    """Compare each active listing's price with its peer group and flag outliers by Tukey's fences.

    Statistics are computed once per distinct price and joined back, which avoids sorting all
    listings of a large peer group in one partition.
    """
    df = current_rows.select(*PEER_GROUP_KEYS[1:], "price", "has_availability")
    active_listings = materialise(
        df.filter(is_active_with_valid_price()).select(
            "listing_id", *PEER_GROUP_KEYS, "price"
        )
    )
    histogram = with_cumulative_weights(
        active_listings.groupBy(*PEER_GROUP_KEYS, "price").count(),
        PEER_GROUP_KEYS,
        "price",
        "count",
    )
    peer_window = Window.partitionBy(*PEER_GROUP_KEYS)
    q1, q3 = (
        quantile("price", Fraction(quartile, 4), peer_window) for quartile in (1, 3)
    )
    outlier_margin = 1.5 * (q3 - q1)
    cheaper_count = col("weight_through") - col("count")
    price_stats = histogram.select(
        *PEER_GROUP_KEYS,
        "price",
        "count",
        col("weight_total").alias("peer_count"),
        quantile("price", MEDIAN, peer_window).alias("peer_median"),
        (cheaper_count / col("weight_total")).alias("cheaper_share"),
        (~col("price").between(q1 - outlier_margin, q3 + outlier_margin)).alias(
            "is_outlier"
        ),
    )
    return salted_left_join(
        active_listings, price_stats, [*PEER_GROUP_KEYS, "price"], "count"
    ).select(*KEY, "price", "peer_count", "peer_median", "cheaper_share", "is_outlier")


def _partial_distinct_counts(df: DataFrame, id_col: str, count_col: str) -> DataFrame:
    """Return partial counts in `count_col` that sum to the distinct id count of each cube cell.

    A plain cube of distinct counts would shuffle eight rows per id and month. Instead, each id's
    months are packed into a bitmask per neighbourhood, room type and year. This smaller result is
    repartitioned by id before being exploded into the eight grouping levels.
    """
    neighbourhood_col, room_type_col = CUBE_DIMENSIONS[:2]

    def null_if_rolled_up(value: Column, level_bit: int) -> Column:
        return when(getbit("grouping_level", lit(level_bit)) == 0, value)

    grouping_cols = {
        key: null_if_rolled_up(col(key), bit)
        for bit, key in enumerate(["year", room_type_col, neighbourhood_col])
    }
    month = month_label(col("year") * 12 + col("bit")).alias("month_year")
    return (
        df.filter(col(id_col).isNotNull())
        .groupBy(
            id_col,
            neighbourhood_col,
            room_type_col,
            year_of(col("month")).alias("year"),
        )
        .agg(F.expr("bit_or(shiftleft(1, month % 12))").alias("mask"))
        .repartition(id_col)
        .withColumn("grouping_level", explode(sequence(lit(0), lit(7))))
        .withColumns(grouping_cols)
        .groupBy(id_col, "grouping_level", *grouping_cols)
        .agg(bit_or(null_if_rolled_up(col("mask"), 0).otherwise(1)).alias("mask"))
        .groupBy("grouping_level", *grouping_cols, "mask")
        .agg(count("*").alias(count_col))
        .withColumn("bit", explode(sequence(lit(0), lit(11))))
        .filter(getbit("mask", "bit") == 1)
        .select("grouping_level", neighbourhood_col, room_type_col, month, count_col)
    )


def build_revenue_cube(current_rows: CurrentRows) -> DataFrame:
    """Build a cube of supply, host counts and revenue by neighbourhood, room type and month."""
    df = materialise(
        current_rows.select("host_id", *CUBE_DIMENSIONS[:2], *REVENUE_INPUTS)
    )
    additive_measures = {
        "listing_months": count("*"),
        "active_months": count_if(is_active()),
        "revenue": F.sum(earned_revenue()),
    }
    base_totals = df.groupBy(*CUBE_DIMENSIONS).agg(
        *(expr.alias(name) for name, expr in additive_measures.items())
    )
    cube_totals = base_totals.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().alias("grouping_level"),
        *(F.sum(name).alias(name) for name in additive_measures),
    )
    measure_cols = "listing_months", "active_months", "listings", "hosts", "revenue"
    distinct_counts = _partial_distinct_counts(
        df, "listing_id", "listings"
    ), _partial_distinct_counts(df, "host_id", "hosts")
    return (
        union_by_name([cube_totals, *distinct_counts])
        .groupBy("grouping_level", *CUBE_DIMENSIONS)
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in measure_cols))
    )
