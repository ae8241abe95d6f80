"""Near-duplicate detection using SimHash (Charikar, STOC 2002) over word shingles.

Text is ASCII-lowercased and split on ASCII whitespace. Each sequence of `shingle` words is joined
with spaces and hashed with XXH64, seed 42; a shorter text forms a single shingle. A fingerprint bit
is set if it is set in more than half of the shingle hashes. Null and blank texts have fingerprint 0
and are matched like any other text.
"""

from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, struct
from xxhash import xxh64_intdigest

from staymart.llm.hamming import find_spanning_edges
from staymart.llm.tasks import (
    to_binary_array,
    group_bounds,
    apply_text_udf,
    lengths_to_offsets,
)
from staymart.llm.words import Words
from staymart.operators.graphs import connected_components
from staymart.operators.joins import left_join
from staymart.sources.scratch import materialise

_SEED = 42
_WORDS_AT_ONCE, _TEXTS_AT_ONCE = 1 << 17, 1 << 10
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def _hash_shingles(words: Words, starts: np.ndarray, shingle: int) -> np.ndarray:
    sizes = np.minimum(words.remaining[starts], shingle)
    offsets = lengths_to_offsets(sizes)
    word_slice = slice(starts[0], starts[-1] + sizes[-1])
    word_idx = np.repeat(starts - starts[0] - offsets[:-1], sizes) + np.arange(
        offsets[-1]
    )
    byte_offsets = np.column_stack(
        [words.starts[word_slice], words.ends[word_slice]]
    ).ravel()
    shingle_words = pa.ListArray.from_arrays(
        offsets, to_binary_array(words.units, byte_offsets).take(2 * word_idx)
    )
    shingles = pc.binary_join(shingle_words, pa.scalar(b" ", pa.large_binary()))
    hashes = map(
        xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(_SEED)
    )
    return np.fromiter(hashes, "<u8", len(starts))


def compute_fingerprints(texts: pa.Array, shingle: int = 3) -> pa.Array:
    """Return the SimHash fingerprint of each text as a signed 64-bit integer."""
    words = Words.between_spaces(pc.ascii_lower(texts))
    starts = np.flatnonzero((words.remaining >= shingle) | (words.positions == 0))
    text_idx = words.owners[starts]
    votes = np.zeros((len(texts), 8, 8), np.int32)
    # Limit the texts per chunk as well as the words, to bound the size of the byte-count table.
    for start, end in pairwise(
        group_bounds(starts // _WORDS_AT_ONCE + text_idx // _TEXTS_AT_ONCE)
    ):
        chunk_text_idx = text_idx[start:end]
        hash_bytes = (
            _hash_shingles(words, starts[start:end], shingle)
            .view(np.uint8)
            .reshape(-1, 8)
            .T
        )
        bin_offsets = (chunk_text_idx - chunk_text_idx[0]) * 256
        chunk_votes = votes[chunk_text_idx[0] : chunk_text_idx[-1] + 1]
        for byte_idx, values in enumerate(hash_bytes):
            counts = np.bincount(
                bin_offsets + values, minlength=len(chunk_votes) * 256
            ).reshape(-1, 256)
            chunk_votes[:, byte_idx] += (counts @ _BITS_OF_BYTE).astype(np.int32)
    majority = votes > np.bincount(text_idx, minlength=len(texts))[:, None, None] // 2
    return pa.array(np.packbits(majority).view("<i8"))


def find_near_duplicate_groups(
    documents: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row, including duplicates.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    minimum `doc_id` in the connected component. Fingerprints are deduplicated first, so exact
    duplicates are searched only once. A row with a null id can still connect other rows, but never
    supplies the `component_id`.
    """
    spark = documents.sparkSession
    fingerprint = apply_text_udf(
        spark, lambda texts: compute_fingerprints(texts, shingle), "bigint"
    )
    fingerprints_df = materialise(
        documents.select("doc_id", fingerprint.alias("fingerprint"))
    )
    distinct_df = materialise(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components_df = connected_components(
        find_spanning_edges(distinct_df.select("fingerprint"), max_distance)
    )
    labelled_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled_df = materialise(
        labelled_df.withColumn("leader", coalesce("leader", "fingerprint"))
    )
    component_ids_df = labelled_df.groupBy("leader").agg(
        F.min("first_id").alias("component_id")
    )
    lookup_df = left_join(labelled_df, component_ids_df, ["leader"]).select(
        "fingerprint", "component_id"
    )
    return left_join(fingerprints_df, lookup_df, ["fingerprint"])


def drop_near_duplicates(
    documents: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the row with the minimum `doc_id` in each near-duplicate group, unchanged.

    Rows with a null id are dropped. If several rows share a retained id, the one with the
    lexicographically greatest text is kept.
    """
    groups_df = find_near_duplicate_groups(documents, shingle, max_distance)
    canonical_ids_df = groups_df.filter(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    canonical_df = documents.select("doc_id", struct("*").alias("row")).join(
        canonical_ids_df, "doc_id", "semi"
    )
    deduped_df = canonical_df.groupBy("doc_id").agg(
        max_by("row", struct("row.text")).alias("row")
    )
    return deduped_df.select("row.*")
