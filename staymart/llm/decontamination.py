"""Detect benchmark items in documents, including copies with altered numbers, names or units.

1. One pass over the corpus extracts candidate passages whose n-gram windows hit a Bloom filter of
   the benchmark. The filter has no false negatives, and no other text is shuffled.
2. The windows of each distinct passage are joined to the benchmark's, both verbatim and as
   templates. Items that differ only by renamed slot values are deduplicated before the join.
3. Windows at the same offset from an item form an alignment. It is accepted if enough words match
   verbatim, or if enough match as a template and the slots are consistent, meaning that values in
   the item map one-to-one to values in the passage.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    least,
    lit,
    min_by,
    sequence,
    sha1,
    struct,
    try_divide,
    unhex,
    when,
)

from staymart.llm.tasks import to_list_array, group_bounds, map_chunks, sanitize_text
from staymart.llm.templates import readings
from staymart.llm.words import Words
from staymart.operators.joins import left_join
from staymart.sources.scratch import materialise

# Broadcast threshold in windows (about 50 MB). Larger benchmarks use a shuffle join.
_BROADCAST_WINDOWS = 400_000
# Caps the Bloom filter at 32 MiB. A fuller filter sends more false positives to the exact join.
_MAX_FILTER_WORDS = 1 << 22
_FILTER_SHIFTS = (40, 46, 52, 58)

_WINDOWS = "shape bigint, n_words bigint, position bigint, key bigint, verbatim boolean, slots array<int>"


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for matching a passage to a benchmark item.

    Matching windows of `window` words must cover `min_words` words of the item, or all of a shorter
    one. Items of fewer than `min_item_words` words are treated as common phrases and never match.
    `min_consistency` is the fraction of distinct slot pairings that must be one-to-one; a value
    below 1 tolerates two slot values that are equal by chance.
    """

    window: int = 6
    min_words: int = 13
    min_item_words: int = 5
    min_consistency: float = 0.8


def _extract_windows(
    texts: DataFrame,
    id_column: str,
    get_start_masks: Callable[[Words], dict[int, np.ndarray]],
) -> DataFrame:
    """Extract n-gram windows. `get_start_masks` returns a mask of allowed starts for each width."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            verbatim, template = readings(batch["text"])
            for view in (verbatim, template):
                words = view.words
                for width, start_mask in get_start_masks(words).items():
                    starts, keys = view.windows(width, start_mask)
                    row_ids = words.owners[starts]
                    yield pa.record_batch(
                        {
                            id_column: batch[id_column].take(row_ids),
                            "shape": template.shapes[row_ids],
                            "n_words": words.counts[row_ids],
                            "position": words.positions[starts],
                            "key": keys.view(np.int64),
                            "verbatim": np.full(len(starts), view.verbatim),
                            "slots": to_list_array(
                                view.slots[starts[:, None] + np.arange(width)]
                            ),
                        }
                    )

    return map_chunks(
        texts, extract, f"{id_column} {dict(texts.dtypes)[id_column]}, {_WINDOWS}"
    )


def _build_benchmark_windows(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    def get_start_masks(words: Words) -> dict[int, np.ndarray]:
        item_lengths = words.counts[words.owners]
        widths = np.minimum(item_lengths, rule.window) * (
            item_lengths >= rule.min_item_words
        )
        return {width: widths == width for width in np.unique(widths).tolist() if width}

    items = benchmark.select(col("item_id").cast("bigint"), sanitize_text())
    windows = _extract_windows(items, "item_id", get_start_masks)
    deduplicated = windows.groupBy(*windows.columns[1:]).agg(
        F.min("item_id").alias("item_id")
    )
    return materialise(deduplicated)


def _build_bloom_filter(windows: DataFrame, count: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each key sets a few bits of one 64-bit word."""
    size = min(_MAX_FILTER_WORDS, 2 << count.bit_length())
    mask_sql = " | ".join(
        f"shiftleft(1L, int(key >>> {shift} & 63))" for shift in _FILTER_SHIFTS
    )
    block_index = col("key").bitwiseAND(size - 1).alias("word")
    populated = (
        windows.groupBy(block_index).agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
    )
    blocks = np.zeros(size, np.int64)
    blocks[populated["word"].to_numpy()] = populated["bits"].to_numpy()
    return blocks.view(np.uint64)


def _probe_bloom_filter(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that may be in the filter."""
    blocks = bloom.take((keys & len(bloom) - 1).view(np.int64))
    hits = np.flatnonzero(blocks >> (keys >> _FILTER_SHIFTS[0] & 63) & 1 != 0)
    for shift in _FILTER_SHIFTS[1:]:
        hits = hits[blocks[hits] >> (keys[hits] >> shift & 63) & 1 != 0]
    return hits


@dataclass(frozen=True)
class _CandidateFilter:
    """The benchmark Bloom filter and length bounds that tasks use to extract candidate passages."""

    bloom: np.ndarray
    widths: list[int]
    fewest_words: int
    longest_item: int

    def passages(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        verbatim, template = readings(batch["text"])
        words = verbatim.words
        is_covered = np.zeros(len(words), bool)
        for view, width in product((verbatim, template), self.widths):
            starts, keys = view.windows(width)
            hit_words = starts[_probe_bloom_filter(self.bloom, keys), None] + np.arange(
                width
            )
            is_covered[np.searchsorted(words.starts, view.words.starts[hit_words])] = (
                True
            )
            is_covered[np.searchsorted(words.ends, view.words.ends[hit_words])] = True

        # Words separated by more than the longest item's length cannot belong to one alignment.
        covered = np.flatnonzero(is_covered)
        row_ids = words.owners[covered]
        segment_ids = np.cumsum(np.diff(covered, prepend=0) > self.longest_item)
        bounds = group_bounds(segment_ids + row_ids)
        eligible = np.flatnonzero(np.diff(bounds) >= self.fewest_words)
        row_ids = row_ids[bounds[eligible]]
        starts = words.starts[covered[bounds[eligible]]] - words.offsets[row_ids]
        ends = words.ends[covered[bounds[eligible + 1] - 1]] - words.offsets[row_ids]
        texts = {
            row_id: batch["text"][row_id].as_py() for row_id in set(row_ids.tolist())
        }
        snippets = [
            texts[row_id][start:end]
            for row_id, start, end in zip(row_ids, starts, ends)
        ]
        columns = [
            batch["doc_id"].take(row_ids),
            starts,
            ends,
            pa.array(snippets, pa.string()),
        ]
        return pa.record_batch(columns, names=["doc_id", "start", "end", "text"])


def _collect_distinct_elements(values: Column) -> Column:
    """Aggregate arrays into their distinct elements. Item length bounds the size per alignment."""
    return array_distinct(flatten(collect_list(values)))


def _select_best_alignments(joined: DataFrame, rule: MatchRule) -> DataFrame:
    """Return the best alignment that satisfies `rule` for each passage and item."""
    covered = sequence("item.position", col("item.position") + F.size("item.slots") - 1)
    zipped = arrays_zip(
        col("item.slots").alias("asked"), col("found.slots").alias("given")
    )
    pairings = F.filter(zipped, lambda pair: least(pair["asked"], pair["given"]) >= 0)
    offset = col("found.position") - col("item.position")
    # A window shared by several items carries their minimum id, so the maximum is most specific.
    max_item_id = F.max("item_id").alias("item_id")
    item_words = col("item.n_words").alias("item_words")
    matched_words = col("matched_words")
    alignments = joined.groupBy(
        "passage", "item.shape", "verbatim", item_words, offset
    ).agg(
        max_item_id,
        F.size(_collect_distinct_elements(covered)).alias("matched_words"),
        _collect_distinct_elements(pairings).alias("pairings"),
    )
    slot_counts = (
        F.size(array_distinct(f"pairings.{side}")) for side in ("asked", "given")
    )
    consistency = coalesce(
        try_divide(least(*slot_counts), F.size("pairings")), lit(1.0)
    )
    evidence = struct(
        matched_words,
        when(col("verbatim"), matched_words).otherwise(0).alias("verbatim_words"),
        "item_words",
        consistency.alias("slot_consistency"),
    )
    return (
        alignments.filter(matched_words >= least("item_words", lit(rule.min_words)))
        .filter(col("verbatim") | (consistency >= rule.min_consistency))
        .withColumn("evidence", evidence)
        .groupBy("passage", "shape")
        .agg(
            max_item_id,
            F.max("evidence")
            .withField("verbatim_words", F.max("evidence.verbatim_words"))
            .alias("best"),
        )
        .select("passage", "item_id", "best.*")
    )


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Find the document passages that match an item of `benchmark` (`item_id`, `text`).

    Returns `doc_id`, the `start` and `end` code point offsets of a span containing the match,
    `item_id`, `matched_words`, `verbatim_words` (0 if only the template matches), `item_words` and
    `slot_consistency`. In a template, a multi-word value counts as one word. Of items that differ
    only by renamed slot values, one is reported. Null and empty texts on either side never match,
    null ids are preserved, and duplicate documents are each reported.
    """
    item_windows = _build_benchmark_windows(benchmark, rule)
    count, widths, shortest, longest = item_windows.agg(
        F.count("key"), collect_set(F.size("slots")), F.min("n_words"), F.max("n_words")
    ).first()
    min_words = min(rule.min_words, shortest or 1)
    prefilter = _CandidateFilter(
        _build_bloom_filter(item_windows, count), widths, min_words, longest or 0
    )
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(prefilter)

    candidates = map_chunks(
        documents.select(col("doc_id").cast("bigint"), sanitize_text()),
        lambda batches: map(broadcast_filter.value.passages, batches),
        "doc_id bigint, start bigint, end bigint, text string",
    )
    candidates = materialise(candidates.withColumn("passage", unhex(sha1("text"))))
    passages = candidates.select("passage", "text").distinct()
    passage_windows = _extract_windows(
        passages, "passage", lambda _: dict.fromkeys(widths, True)
    )
    if count <= _BROADCAST_WINDOWS:
        item_windows = broadcast(item_windows)
    joined = passage_windows.alias("found").join(
        item_windows.alias("item"), ["key", "verbatim"]
    )
    return (
        candidates.drop("text")
        .join(_select_best_alignments(joined, rule), "passage")
        .drop("passage")
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and details of the longest overlap for each row.

    Ties are broken by smallest `item_id`. Rows with the same id, including null, share one result.
    """
    overlaps = find_overlaps(documents, benchmark, rule)
    overlap_columns = overlaps.columns[1:]
    sort_key = struct(-col("matched_words"), "item_id", "start")
    best_overlaps = overlaps.groupBy("doc_id").agg(
        F.size(collect_set(struct("item_id"))).cast("bigint").alias("n_items"),
        min_by(struct(*overlap_columns), sort_key).alias("best"),
    )
    return left_join(documents.select("doc_id"), best_overlaps, ["doc_id"]).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.*",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag and return the rest unchanged."""
    overlaps = find_overlaps(documents, benchmark, rule)
    flagged = materialise(overlaps.select("doc_id").distinct())
    return documents.join(
        flagged, documents["doc_id"].eqNullSafe(flagged["doc_id"]), "anti"
    )
