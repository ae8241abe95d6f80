"""Star schema audits: key uniqueness, referential integrity and bias from join fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, least, lit

from staymart.functions.months import is_valid_month, month_index, month_label
from staymart.operators.joins import left_join, union_by_name
from staymart.warehouse import marts
from staymart.warehouse.marts import NEIGHBOURHOOD
from staymart.warehouse.summary import weighted_mean


def key_audit(
    fact_df: DataFrame,
    lga_df: DataFrame,
    population_df: DataFrame,
    medians_df: DataFrame,
) -> DataFrame:
    """Count fact and dimension rows per LGA code, and flag duplicate and orphan keys."""
    key_dfs = {
        "fact_rows": fact_df.select("lga_code"),
        "dim_lga_rows": lga_df.select("lga_code"),
        "g01_rows": population_df.select("clean_lga_code"),
        "g02_rows": medians_df.select("clean_lga_code"),
    }
    labelled_dfs = (
        df.toDF("lga_code").withColumn("origin", lit(name))
        for name, df in key_dfs.items()
    )
    counts = (
        union_by_name(labelled_dfs)
        .groupBy("lga_code")
        .agg(*(count_if(col("origin") == name).alias(name) for name in key_dfs))
    )
    dim_count_cols = list(key_dfs)[1:]
    is_unmatched = col("lga_code").isNull() | (least(*dim_count_cols) == 0)
    return counts.withColumns(
        {
            "is_repeated": greatest(*dim_count_cols) > 1,
            "is_orphan": (col("fact_rows") > 0) & is_unmatched,
        }
    )


def _weighted_with_id(snapshots: DataFrame, codes: DataFrame) -> DataFrame:
    return marts.build_weighted_listings(snapshots, codes).filter(
        col("month_year").isNotNull()
    )


def join_bias(snapshots: DataFrame, codes: DataFrame) -> DataFrame:
    """Compare row counts and mean active prices before and after the star join.

    Returns one row per neighbourhood and month.
    """
    return (
        _weighted_with_id(snapshots, codes)
        .groupBy(*NEIGHBOURHOOD.keys)
        .agg(
            count("*").alias("source_rows"),
            F.sum("weight").cast("bigint").alias("joined_rows"),
            avg("price").alias("plain_avg_price"),
            weighted_mean("price").alias("joined_avg_price"),
        )
    )


def restatements(snapshots: DataFrame, codes: DataFrame) -> DataFrame:
    """Compare earlier months' published metrics before and after loading the latest month."""
    metrics = {
        "superhosts": "total_superhost_count",
        "avg_price": "true_avg_price_active_listings",
        "median_price": "true_median_price_active_listings",
    }
    keys = NEIGHBOURHOOD.keys

    def compute_metrics(df: DataFrame, suffix: str) -> DataFrame:
        stats_df = marts.star_statistics(_weighted_with_id(df, codes), NEIGHBOURHOOD)
        metric_cols = (
            col(column).alias(f"{name}_{suffix}") for name, column in metrics.items()
        )
        return stats_df.select(*keys, *metric_cols)

    latest_month = (
        snapshots.filter(is_valid_month())
        .agg(month_label(F.max(month_index())))
        .scalar()
    )
    before_df = compute_metrics(
        snapshots.filter(~col("month_year").eqNullSafe(latest_month)), "before"
    )
    return left_join(before_df, compute_metrics(snapshots, "after"), keys).select(
        *keys,
        *(f"{name}_{suffix}" for name in metrics for suffix in ("before", "after")),
    )
