"""Corpus-wide substring deduplication using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences give every residue modulo the
period. Any two identical windows therefore reach a cover position at the same word offset, which is
less than one period (Burkhardt and Kärkkäinen, CPM 2003). The algorithm has three passes:

1. Hash anchors of `window - period + 1` words at cover positions only (4 in every 13 by default).
2. Extend each duplicate anchor to its surrounding windows. Only those windows can be duplicates.
3. Remove all but the first occurrence of each duplicate window from the texts.

Occurrences are grouped rather than compared pairwise, so cost is linear in the occurrence count.
Windows are compared by 96-bit hashes.
"""

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, octet_length

from staymart.llm.tasks import (
    to_binary_array,
    to_bytes_and_offsets,
    group_bounds,
    map_chunks,
    lengths_to_offsets,
    sanitize_text,
)
from staymart.llm.words import Words, mix64, window_hashes

# The minimum cover is found by brute force, which is fast up to this period.
MAX_PERIOD = 31

# Each hash is split into `key` and `check`. Anchors use 48 bits, since a collision only causes an
# unnecessary extension. High-entropy bytes are adjacent so that the rest of each entry compresses
# well in the shuffle.
_ANCHOR_DTYPE = np.dtype(
    [("position", ">i4"), ("key", "<u4"), ("check", "<u2"), ("doc_id", "<i8")]
)
_WINDOW_DTYPE = np.dtype(
    [("position", ">i4"), ("key", "<u8"), ("check", "<u4"), ("doc_id", "<i8")]
)
_CHECK_MULTIPLIER = 0xD1342543DE82EF95
_PACKED_SCHEMA = "bucket bigint, entries binary"
# Number of entries a task buffers for map-side deduplication before the shuffle.
_BATCH_ENTRIES = 1 << 19
# Input text per bucket. Even with one-letter words, this gives about 100 MB of entries per task.
_BUCKET_TEXT_BYTES = 8 << 20


@cache
def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences cover all residues modulo `period`."""
    candidates = (
        (0, *rest)
        for size in range(period)
        for rest in combinations(range(1, period), size)
    )
    return next(
        c for c in candidates if len({(a - b) % period for a in c for b in c}) == period
    )


def _entries(
    dtype: np.dtype,
    batch: pa.RecordBatch,
    words: Words,
    is_start: np.ndarray,
    width: int,
) -> np.ndarray:
    starts = np.flatnonzero(is_start & (words.remaining >= width))
    entries = np.empty(len(starts), dtype)
    entries["key"] = window_hashes(words.hashes, starts, width)
    entries["check"] = window_hashes(words.hashes, starts, width, _CHECK_MULTIPLIER)
    entries["position"] = words.positions.take(starts)
    entries["doc_id"] = batch["doc_id"].to_numpy().take(words.owners.take(starts))
    return entries


def _find_duplicate_indices(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first and of the later occurrences of each duplicate hash."""
    candidates = np.flatnonzero(pd.Index(entries["key"].copy()).duplicated(keep=False))
    sort_fields = ("position", "doc_id", "check", "key")
    candidates = candidates[
        np.lexsort([entries[name][candidates] for name in sort_fields])
    ]
    keys = entries["key"][candidates]
    checks = entries["check"][candidates]
    is_repeat = np.zeros(len(candidates) + 1, bool)
    is_repeat[1:-1] = (keys[1:] == keys[:-1]) & (checks[1:] == checks[:-1])
    return candidates[is_repeat[1:] & ~is_repeat[:-1]], candidates[is_repeat[:-1]]


def _concat_in_batches(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk)
        if size >= _BATCH_ENTRIES:
            yield np.concatenate(buffer, dtype=buffer[0].dtype)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer, dtype=buffer[0].dtype)


class _DuplicateFinder:
    """Finds entries with duplicate hashes, optionally including the first occurrence.

    To avoid skew from frequent hashes, a task sends only the first occurrence in each batch to the
    hash's bucket. The rest are known duplicates and go to negative buckets, partitioned by document.
    """

    def __init__(self, dtype: np.dtype, num_buckets: int, with_first: bool):
        self._layout = dtype
        self._buckets = num_buckets
        self._with_first = with_first

    def _found(self, first_idx: np.ndarray, repeat_idx: np.ndarray) -> np.ndarray:
        return (
            np.concatenate([first_idx, repeat_idx]) if self._with_first else repeat_idx
        )

    def send(self, chunks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Pack a task's entries into one row per batch and bucket for the shuffle."""
        for entries in _concat_in_batches(chunks):
            first_idx, repeat_idx = _find_duplicate_indices(entries)
            duplicates = entries.take(np.sort(self._found(first_idx, repeat_idx)))
            duplicates["key"] = duplicates["check"] = 0
            entries = np.delete(entries, repeat_idx)
            yield self._pack(entries, entries["key"], sign=1)
            yield self._pack(duplicates, mix64(duplicates["doc_id"]), sign=-1)

    def _pack(
        self, entries: np.ndarray, hashes: np.ndarray, sign: int
    ) -> pa.RecordBatch:
        buckets = (hashes % self._buckets + 1).astype(np.min_scalar_type(self._buckets))
        order = np.argsort(buckets, kind="stable")
        bounds = group_bounds(buckets[order])
        packed = to_binary_array(
            entries.take(order), bounds * self._layout.itemsize
        ).cast(pa.binary())
        bucket_ids = sign * buckets[order[bounds[:-1]]].astype(np.int64)
        return pa.record_batch({"bucket": bucket_ids, "entries": packed})

    def positions(self, packed_df: DataFrame) -> DataFrame:
        """Return `doc_id` and the word `positions` of the duplicates in each document."""

        def find_bucket_duplicates(key: tuple, table: pa.Table) -> pa.Table:
            entries = to_bytes_and_offsets(table["entries"].combine_chunks())[0].view(
                self._layout
            )
            if key[0].as_py() > 0:
                entries = entries.take(self._found(*_find_duplicate_indices(entries)))
            positions = entries["position"].astype(np.int32)
            return pa.table({"doc_id": entries["doc_id"].copy(), "position": positions})

        duplicates_df = packed_df.groupBy("bucket").applyInArrow(
            find_bucket_duplicates, "doc_id bigint, position int"
        )
        return duplicates_df.groupBy("doc_id").agg(
            collect_list("position").alias("positions")
        )


def _proximity_mask(
    words: Words, positions: pa.ListArray, before: int, after: int
) -> np.ndarray:
    """Return a mask of the words in `[p - before, p + after]` for any `p` in `positions`."""
    doc_offsets = words.bounds.take(positions.value_parent_indices().to_numpy())
    flat_positions = positions.flatten().to_numpy()
    start_counts = np.bincount(
        doc_offsets + np.maximum(flat_positions - before, 0), minlength=len(words) + 1
    )
    end_counts = np.bincount(
        doc_offsets + flat_positions + after + 1, minlength=len(words) + 1
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _cut(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = Words.between_spaces(batch["text"])
    is_removed = _proximity_mask(words, batch["positions"], 0, window - 1)
    is_continuation = is_removed & np.roll(is_removed, 1) & (words.positions > 0)
    first_idx = np.flatnonzero(is_removed & ~is_continuation)
    last_idx = np.flatnonzero(is_removed & ~np.roll(is_continuation, -1))

    # Remove each passage with its trailing whitespace, and drop the newline that `Words` appended.
    text_ends = words.offsets[1:] - 1
    next_word_starts = np.append(words.starts, len(words.units))[last_idx + 1]
    removed_ranges = words.starts[first_idx], np.minimum(
        next_word_starts, text_ends[words.owners[last_idx]]
    )
    split_offsets = np.sort(np.concatenate([words.offsets, text_ends, *removed_ranges]))
    retained_segments = to_binary_array(words.units, split_offsets).take(
        np.arange(0, len(split_offsets) - 1, 2)
    )
    data, offsets = to_bytes_and_offsets(retained_segments)
    bounds = lengths_to_offsets(
        np.bincount(words.owners[first_idx], minlength=len(batch))
    )
    spans = [words.positions[first_idx], words.positions[last_idx] + 1]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": to_binary_array(
                data, offsets[bounds + np.arange(len(bounds))]
            ).cast(pa.string()),
            "n_words": words.counts,
            "n_removed": words.sum_by_text(is_removed),
            "removed": pa.ListArray.from_arrays(
                bounds, pa.StructArray.from_arrays(spans, ["start", "end"])
            ),
        }
    )


def remove_repeated_passages(
    documents: DataFrame, window: int = 20, period: int = 13
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs earlier in the corpus.

    Text is split on ASCII whitespace and words are compared without normalisation. Occurrences are
    ordered by `doc_id`, then by position, and are matched against the original input. `period`
    affects only performance, never the result: a longer period gives fewer but shorter anchors.

    Returns `doc_id`, the remaining `text` with its formatting preserved, `n_words`, `n_removed`,
    and the `removed` ranges of word positions. Null text is treated as empty. Rows with a null id
    are dropped, and duplicate ids are resolved by keeping the lexicographically greatest text.
    """
    if not 1 <= period <= min(window, MAX_PERIOD):
        raise ValueError(
            f"the period must lie between 1 and the window, and up to {MAX_PERIOD}"
        )
    df = documents.select(col("doc_id").cast("bigint"), sanitize_text())
    df = df.where(col("doc_id").isNotNull())
    total_bytes = df.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = max(4 * num_partitions, total_bytes // _BUCKET_TEXT_BYTES)
    anchor_finder = _DuplicateFinder(_ANCHOR_DTYPE, num_buckets, with_first=True)
    window_finder = _DuplicateFinder(_WINDOW_DTYPE, num_buckets, with_first=False)
    in_cover = np.isin(np.arange(period), difference_cover(period))
    anchor_width = window - period + 1

    def hash_anchors(batch: pa.RecordBatch) -> np.ndarray:
        words = Words.between_spaces(batch["text"])
        return _entries(
            _ANCHOR_DTYPE,
            batch,
            words,
            in_cover.take(words.positions % period),
            anchor_width,
        )

    def hash_candidate_windows(batch: pa.RecordBatch) -> np.ndarray:
        words = Words.between_spaces(batch["text"])
        contains_anchor = _proximity_mask(words, batch["positions"], period - 1, 0)
        return _entries(_WINDOW_DTYPE, batch, words, contains_anchor, window)

    # The texts are shuffled only once; all three passes reuse this shuffle.
    texts_df = df.groupBy("doc_id").agg(F.max("text").alias("text"))
    packed_df = map_chunks(
        texts_df,
        lambda batches: anchor_finder.send(map(hash_anchors, batches)),
        _PACKED_SCHEMA,
    )
    candidates_df = texts_df.join(anchor_finder.positions(packed_df), "doc_id")
    packed_df = map_chunks(
        candidates_df,
        lambda batches: window_finder.send(map(hash_candidate_windows, batches)),
        _PACKED_SCHEMA,
    )
    annotated_df = texts_df.join(window_finder.positions(packed_df), "doc_id", "left")
    schema = (
        "doc_id bigint, text string, n_words bigint, n_removed bigint,"
        " removed array<struct<start: bigint, end: bigint>>"
    )
    return map_chunks(
        annotated_df, lambda batches: (_cut(batch, window) for batch in batches), schema
    )
