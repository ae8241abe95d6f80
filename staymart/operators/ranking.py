"""Top-N selection and row numbering that avoid sending an entire group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from staymart.operators.partitions import repartition_by_size, measure_key_load
from staymart.sources.scratch import materialise

# `monotonically_increasing_id` stores the position within the partition in its low 33 bits.
_POSITIONS_PER_PARTITION = 1 << 33


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `output_col`.

    Spark also applies the limit on the map side (`WindowGroupLimit`), so a hot key sends at most
    `limit` rows per input partition through the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_df = df.withColumn(output_col, row_number).filter(col(output_col) <= limit)
    return top_df.withColumn(output_col, col(output_col).cast("bigint"))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return one row per key: the maximum by the `order` columns, with nulls ranked lowest."""
    descending = [desc_nulls_last(name) for name in order]
    return top_per_group(df, keys, descending, 1, "_place").drop("_place")


def gather_rivals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    by: Sequence[str],
    ranges: bool = False,
) -> DataFrame:
    """Repartition on `by`, a subset of `keys`, so `max_row_per_key` needs no further shuffle.

    On its own, `max_row_per_key` fully sorts every input partition, which is only worthwhile when
    it drops many rows. Here only hot values of the first key are deduplicated up front.
    """
    row_count, is_hot_key = measure_key_load(df, keys[0])
    if is_hot_key is not None:
        deduplicated_df = max_row_per_key(df.filter(is_hot_key), keys, order)
        df = df.filter(~is_hot_key).unionByName(deduplicated_df)
    return repartition_by_size(df, by, row_count, ranges)


def number_rows_per_group(
    df: DataFrame,
    keys: Sequence[str],
    bucket_col: str,
    order: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1, ordered by `bucket_col` then `order`, and add `group_size`.

    Each bucket is sorted independently and offset by the sizes of the preceding buckets, so task
    size depends on the largest bucket rather than the largest group.
    """
    bucketed_df = df.withColumn("_band", struct(*keys, bucket_col))
    window = Window.partitionBy(*(f"_band.{key}" for key in keys))
    offsets = bucketed_df.groupBy("_band").count()
    offsets = offsets.select(
        "_band",
        (
            F.sum("count").over(window.orderBy(f"_band.{bucket_col}")) - col("count")
        ).alias("_before"),
        F.sum("count").over(window).alias("group_size"),
    )
    row_number = F.row_number().over(Window.partitionBy("_band").orderBy(*order))
    numbered_df = bucketed_df.withColumn(output_col, row_number).join(offsets, "_band")
    return numbered_df.withColumn(output_col, col("_before") + col(output_col)).drop(
        "_band", "_before"
    )


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign global row numbers from 1 using a range sort instead of a single-partition window.

    Range boundaries are sampled, so the sorted rows are materialised before being read twice.
    Only one count per partition is collected to the driver.
    """
    position = monotonically_increasing_id() % _POSITIONS_PER_PARTITION
    sorted_df = materialise(
        df.orderBy(*order).withColumns(
            {"_range": spark_partition_id(), output_col: position}
        )
    )
    sizes = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = lit(list(offsets)).cast("array<bigint>")[col("_range")]
    return sorted_df.select((offset + col(output_col)).alias(output_col), *df.columns)
