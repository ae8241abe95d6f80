"""Distinct counts, price quantiles and heavy-hitter hosts from mergeable sketches."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from staymart.functions.measures import is_active
from staymart.operators.ranking import top_per_group
from staymart.warehouse.marts import NEIGHBOURHOOD
from staymart.warehouse.star import dim_listing

MARKET_KEYS = NEIGHBOURHOOD.keys

# 2**14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (10, 25, 50, 75, 90, 99)
# This many counters bound the error in a host's row count to 0.01% of the month's rows.
HOSTS_TRACKED = 10_000


def id_summaries(snapshots: DataFrame) -> DataFrame:
    """Compute row counts and HLL sketches of listing and host ids per neighbourhood and month."""
    return (
        dim_listing(snapshots)
        .groupBy(*MARKET_KEYS)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("listing_id", HLL_LOG_REGISTERS).alias("listings"),
            hll_sketch_agg("host_id", HLL_LOG_REGISTERS).alias("hosts"),
        )
    )


def distinct_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listings and hosts at every cube level by merging `id_summaries` output."""
    estimates = {
        f"approx_{sketch_col}": hll_sketch_estimate(hll_union_agg(sketch_col))
        for sketch_col in ("listings", "hosts")
    }
    totals = sketches.cube(*MARKET_KEYS).agg(
        grouping_id().alias("grouping_level"),
        F.sum("row_count").alias("row_count"),
        *(estimate.alias(name) for name, estimate in estimates.items()),
    )
    return totals.select("grouping_level", *MARKET_KEYS, "row_count", *estimates)


def price_quantiles(snapshots: DataFrame) -> DataFrame:
    """Estimate price percentiles of active listings per neighbourhood and month."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = percentile_approx("price", probabilities, QUANTILE_ACCURACY)
    return (
        dim_listing(snapshots)
        .where(is_active() & col("price").isNotNull())
        .groupBy(*MARKET_KEYS)
        .agg(
            count("*").alias("price_count"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def heavy_hitter_hosts(
    snapshots: DataFrame, limit: int = 20, capacity: int = HOSTS_TRACKED
) -> DataFrame:
    """Estimate each month's top hosts by row count using mergeable Misra-Gries sketches.

    Each task keeps the `capacity` largest counters per month and subtracts the largest evicted
    count, so merged counters undercount by at most 1 / `capacity` of the month's rows. Counters
    that reach 0 are kept so that hosts are still returned when all counts are equally small.
    """
    keys = ["month_year", "host_id"]

    def build_sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters, totals = {}, {}
        for batch in batches:
            for month, hosts in batch.groupby("month_year")["host_id"]:
                totals[month] = totals.get(month, 0) + len(hosts)
                combined_counts = pd.concat(
                    [counters.get(month), hosts.value_counts(sort=False)]
                )
                top = (
                    combined_counts.groupby(level=0, sort=False)
                    .sum()
                    .nlargest(capacity + 1)
                )
                counters[month] = top.iloc[:capacity] - top.iloc[capacity:].sum()
        for month, top in counters.items():
            # Emit the month's exact row count as a sentinel row with a null host_id.
            columns = {"host_id": [None, *top.index], "count": [totals[month], *top]}
            yield pd.DataFrame({"month_year": month, **columns})

    host_rows = snapshots.where(col("host_id").isNotNull()).select(*keys)
    sketches = host_rows.mapInPandas(
        build_sketches, "month_year string, host_id string, count bigint"
    )
    merged = sketches.groupBy(*keys).agg(F.sum("count").alias("count"))
    ranked = top_per_group(
        merged, ["month_year"], [desc("count"), "host_id"], limit + 1, "place"
    )
    return ranked.select(
        "month_year",
        (col("place") - 1).alias("host_rank"),
        "host_id",
        F.max("count").over(Window.partitionBy("month_year")).alias("month_rows"),
        greatest("count", lit(1)).alias("approx_rows"),
    ).where(col("host_rank") > 0)
