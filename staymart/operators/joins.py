"""Unions and skew-resistant joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from staymart.sources.scratch import materialise

# Keys with at least this many rows are considered hot and salted across tasks.
HOT_ROWS = 50_000
# Row limit for the library's only explicit broadcast.
MAX_HOT_KEYS = 100_000


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def left_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join `lookup_df` to `df` on `keys` using null-safe equality.

    There is no broadcast hint: Spark broadcasts `lookup_df` if its measured size is small and
    shuffles otherwise. The null-safe condition gives each side its own shuffle, which is the only
    plan shape in which adaptive query execution (AQE) splits a skewed partition. A plain join
    directly on an aggregate would reuse the aggregate's shuffle and leave the hot key in one task.
    """
    join_condition = expr(" AND ".join(f"many.`{key}` <=> one.`{key}`" for key in keys))
    lookup_cols = (f"one.`{name}`" for name in lookup_df.columns if name not in keys)
    joined_df = df.alias("many").join(lookup_df.alias("one"), join_condition, "left")
    return joined_df.selectExpr("many.*", *lookup_cols)


def is_hot_key(size: str) -> Column:
    """Check whether the row count in column `size` reaches the hot key threshold."""
    return col(size) >= HOT_ROWS


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Run a salted `left_join`, using the per-key row counts in column `size` of `lookup_df`.

    The largest keys with at least `HOT_ROWS` rows are broadcast, up to `MAX_HOT_KEYS`. Their rows
    then need no further match and are salted by input partition, so they stay evenly distributed in
    the shuffle join that handles all other keys. This also splits large volumes of identical rows,
    which compress too well for AQE to detect the skew.

    `lookup_df` is materialised first. If it is small, `df` is not shuffled at all.
    """
    return salted_left_join_materialised(df, materialise(lookup_df), keys, size)


def salted_left_join_materialised(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Run `salted_left_join` with a `lookup_df` that is already materialised."""
    hot_keys_df = lookup_df.filter(is_hot_key(size))
    if hot_keys_df.first() is None:
        return left_join(df, lookup_df, keys)
    payload = struct(*(name for name in lookup_df.columns if name not in keys))
    hot_keys_df = (
        hot_keys_df.orderBy(desc(size), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, payload.alias("_hot"))
    )
    key_hash = xxhash64(*keys)
    salt = when(col("_hot").isNull(), key_hash).otherwise(spark_partition_id())
    salted_df = left_join(df, broadcast(hot_keys_df), keys).withColumn("_route", salt)
    hashed_lookup_df = lookup_df.select(
        key_hash.alias("_route"), *keys, payload.alias("_cold")
    )
    joined_df = left_join(salted_df, hashed_lookup_df, ["_route", *keys])
    return joined_df.withColumn("_hot", coalesce("_hot", "_cold")).select(
        *df.columns, "_hot.*"
    )
