"""Deduplication that lets rows with a unique key bypass the shuffle."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    expr,
    get,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from staymart.operators.partitions import repartition_by_size

# The Bloom filter of duplicate keys uses one bit per row, up to this many 64-bit words (16 MB).
FILTER_WORDS = 1 << 21
# Below this ratio of distinct keys to rows, there may be too few unique rows to justify the filter.
MIN_UNIQUE_RATIO = 0.75


def _is_duplicate_candidate(df: DataFrame, key_hash: Column, row_count: int) -> Column:
    """Return a predicate matching every duplicated `key_hash`, with possible false positives.

    Uses a Bloom filter with one hash function. Only the hashes are shuffled to build it.
    """
    words = np.zeros(min(row_count // 64 + 1, FILTER_WORDS), np.int64)

    def locate_bit(value: Column) -> tuple[Column, Column]:
        word = pmod(shiftright(value, 6), lit(len(words)))
        return word.cast("int").alias("word"), value.bitwiseAND(63).cast("int").alias(
            "bit"
        )

    hashes = repartition_by_size(df.select(key_hash.alias("code")), ["code"], row_count)
    duplicates = (
        hashes.groupBy("code")
        .count()
        .filter("count > 1")
        .select(*locate_bit(col("code")))
    )
    masks = (
        duplicates.groupBy("word")
        .agg(expr("bit_or(shiftleft(1L, bit)) AS bits"))
        .toArrow()
    )
    words[masks["word"].to_numpy()] = masks["bits"].to_numpy()
    bloom_filter = df.sparkSession.createDataFrame(
        pa.table({"words": [words]})
    ).scalar()
    word, bit = locate_bit(key_hash)
    return getbit(get(bloom_filter, word), bit) == 1


def resolve_duplicates(
    df: DataFrame, keys: Sequence[str], resolve: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the same rows as `resolve(df)`, letting most rows with a unique key skip `resolve`.

    `resolve` must process each key independently and leave rows with a unique key unchanged.
    Bloom filter false positives also go through it, so a saturated filter increases the shuffle
    but never affects correctness. `df` is evaluated several times and must be deterministic.
    """
    key_hash = xxhash64(*keys)
    row_count, key_count = df.agg(count("*"), approx_count_distinct(key_hash)).first()
    if key_count <= row_count * MIN_UNIQUE_RATIO:
        return resolve(df)
    is_candidate = _is_duplicate_candidate(df, key_hash, row_count)
    return df.filter(~is_candidate).unionByName(resolve(df.filter(is_candidate)))
