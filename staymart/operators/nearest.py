"""Nearest-neighbour matching within blocks, without a per-block cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    last,
    least,
    struct,
    when,
)

from staymart.operators.joins import salted_left_join


def nearest_match(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    block_keys: Sequence[str],
    value_col: str,
    id_col: str,
) -> DataFrame:
    """Match each query row to the candidate in its block with the closest `value_col`.

    Ties are broken by the smallest `id_col`. Rows without candidates are dropped; the others gain
    `match_id`, `match_value` and `candidate_count`. Both sides are aggregated to one row per block
    and distinct value, where the best match is the nearest candidate below or above. The work is
    linear, and each block's task processes only distinct values.
    """
    distinct_values_df = (
        candidates_df.select(*block_keys, value_col, col(id_col).alias("_id"))
        .unionByName(
            queries_df.select(*block_keys, value_col), allowMissingColumns=True
        )
        .groupBy(*block_keys, value_col)
        .agg(
            F.min("_id").alias("_id"),
            count("_id").alias("_candidates"),
            count_if(col("_id").isNull()).alias("_seekers"),
        )
    )
    block_window = Window.partitionBy(*block_keys)
    candidate = when(
        col("_id").isNotNull(), struct("_id", col(value_col).alias("_value"))
    )

    def last_candidate(order):
        cumulative_window = block_window.orderBy(order).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return last(candidate, ignorenulls=True).over(cumulative_window)

    def score_candidate(side: str):
        distance = F.abs(col(value_col) - col(f"{side}._value")).alias("_distance")
        return when(
            col(side).isNotNull(), struct(distance, f"{side}._id", f"{side}._value")
        )

    neighbours_df = distinct_values_df.select(
        *block_keys,
        value_col,
        "_seekers",
        last_candidate(asc(value_col)).alias("_below"),
        last_candidate(desc(value_col)).alias("_above"),
        F.sum("_candidates").over(block_window).alias("candidate_count"),
    )
    best_match = least(score_candidate("_below"), score_candidate("_above"))
    matches_df = neighbours_df.filter(col("_seekers") > 0).select(
        *block_keys,
        value_col,
        "_seekers",
        best_match["_id"].alias("match_id"),
        best_match["_value"].alias("match_value"),
        "candidate_count",
    )
    joined_df = salted_left_join(
        queries_df, matches_df, [*block_keys, value_col], "_seekers"
    )
    return joined_df.filter(col("candidate_count") > 0).drop("_seekers")
