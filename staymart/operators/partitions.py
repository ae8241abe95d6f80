"""Helpers that scale shuffle partitions with row count to keep task sizes constant."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

# Target rows per task. Sorting this many full-width listing records takes about 100 MB.
TASK_ROWS = 250_000
_BUCKETS = 1024


class KeyLoad(NamedTuple):
    """A table's row count and a predicate for rows in skewed key buckets, if there are any."""

    row_count: int
    is_crowded: Column | None


def measure_key_load(df: DataFrame, key: str) -> KeyLoad:
    """Detect skew by counting rows per hash bucket of `key`. Only the bucket counts are collected.

    A bucket is skewed if it exceeds the mean bucket size by more than `TASK_ROWS`.
    """
    bucket = pmod(xxhash64(key), lit(_BUCKETS))
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    row_count = sum(bucket_counts.values())
    skewed_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count > row_count / _BUCKETS + TASK_ROWS
    ]
    return KeyLoad(row_count, bucket.isin(skewed_buckets) if skewed_buckets else None)


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], row_count: int, by_range: bool = False
) -> DataFrame:
    """Hash- or range-partition `df` by `keys` into enough partitions for `row_count` rows.

    Adaptive query execution (AQE) coalesces the partitions of a window or aggregate but never splits
    them. The partition count is therefore left to AQE unless the session setting is too low.
    """
    repartition = df.repartitionByRange if by_range else df.repartition
    num_partitions = ceil(row_count / TASK_ROWS)
    if num_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return repartition(num_partitions, *keys)
    return repartition(*keys)


@contextmanager
def shuffles_for(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Temporarily raise the shuffle partition count if needed to fit `row_count` rows.

    Unlike `repartition_by_size`, this allows partial aggregation before the shuffle.
    """
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key, None)
    spark.conf.set(
        conf_key, max(int(spark.conf.get(conf_key)), ceil(row_count / TASK_ROWS))
    )
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(conf_key)
        else:
            spark.conf.set(conf_key, original_value)
