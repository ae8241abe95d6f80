"""Deterministic stratified sampling of listings and their snapshot history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, lower, shiftright, xxhash64

from staymart.operators.joins import salted_left_join, is_hot_key
from staymart.operators.ranking import number_rows_per_group
from staymart.sources.scratch import materialise

STRATUM_COLUMN = "listing_neighbourhood"

# The leading bits of the listing id hash split a stratum into 2**10 independently sorted bands.
BAND_BITS = 10


def draw_stratified_sample(
    snapshots: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Sample exactly `ceil(n / downsample_factor)` of each neighbourhood's `n` listings.

    Returns the sampled listings, and all their snapshots with a `sample_weight`. Listings are
    selected in order of a seeded hash of their id. This gives each an equal selection probability
    and keeps the sample deterministic regardless of row order, partitioning or task retries.
    """
    valid_snapshots = snapshots.filter(col("listing_id").isNotNull())
    listings = materialise(
        valid_snapshots.groupBy("listing_id")
        .agg(
            F.min(lower(STRATUM_COLUMN)).alias(STRATUM_COLUMN),
            count("*").alias("row_count"),
        )
        .withColumn("ticket", xxhash64(lit(seed), "listing_id"))
        .withColumn("band", shiftright("ticket", 64 - BAND_BITS))
    )
    sample_size = ceil(col("stratum_listings") / downsample_factor)
    is_sampled = col("draw_no") <= sample_size
    # Keep hot keys even when they are not sampled, so the join below can salt them.
    ranked_listings = materialise(
        number_rows_per_group(
            listings, [STRATUM_COLUMN], "band", ["ticket", "listing_id"], "draw_no"
        )
        .withColumnRenamed("group_size", "stratum_listings")
        .withColumn("sample_weight", col("stratum_listings") / sample_size)
        .filter(is_sampled | is_hot_key("row_count"))
        .select(
            STRATUM_COLUMN,
            "draw_no",
            "listing_id",
            "stratum_listings",
            "sample_weight",
            "row_count",
        )
    )
    panel = salted_left_join(
        valid_snapshots,
        ranked_listings.drop(STRATUM_COLUMN),
        ["listing_id"],
        "row_count",
    )
    return ranked_listings.filter(is_sampled), panel.filter(is_sampled).select(
        *valid_snapshots.columns, "sample_weight"
    )
