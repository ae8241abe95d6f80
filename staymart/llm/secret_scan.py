"""Secret detection in text, using known credential patterns and entropy analysis.

Pattern matches are always reported. In addition, every long run of a single character class is a
candidate, and its Shannon entropy is computed incrementally over a sliding window. Spans that reach
the entropy threshold for their class are reported unless the allow-list covers them.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from math import log2
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staymart.llm.tasks import apply_text_udf


class Span(NamedTuple):
    """A finding covering the code point range [`start`, `end`)."""

    kind: str
    start: int
    end: int


class CharacterClass(NamedTuple):
    """Entropy detection rule for strings drawn from `alphabet`.

    A secret must have at least `min_bits` of entropy per character over `window` characters, and
    contain characters from each of `groups`.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    groups: tuple[str, ...]


_KEYWORDS = "password|passwd|secret|token|api_?key"
# Maps each finding kind to its regex and the minimum length of the last capture group.
PATTERNS = {
    "assign": (
        re.compile(rf"""(?ai)({_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""),
        8,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile("([0-9a-f]{32,})"), 32),
}

# Smallest alphabet first. Each threshold is slightly below the entropy of a random string.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", 24, 3.0, ("0-9", "a-fA-F")),
    CharacterClass("entropy_base36", "0-9A-Z", 20, 3.7, ("0-9", "A-Z")),
    CharacterClass("entropy_base36", "0-9a-z", 24, 3.9, ("0-9", "a-z")),
    CharacterClass("entropy_base64", "0-9A-Za-z+/_-", 24, 4.1, ("0-9", "a-z", "A-Z")),
)
FINDING_KINDS = (*PATTERNS, *dict.fromkeys(rule.kind for rule in CHARACTER_CLASSES))

# High-entropy strings that are not secrets: UUIDs, integrity hashes, inline images, commit ids and
# checksums, alphabet sequences, and documentation placeholders.
ALLOW_LIST = (
    r"(?i)\b[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\b",
    r"\bsha(?:1|256|384|512)-[A-Za-z0-9+/]+",
    r";base64,[A-Za-z0-9+/]+",
    r"(?i)\b(?:commit|checksum|md5|sha-?(?:1|256|512))[ :=/]{1,3}[0-9a-f]+",
    r"(?i)(?<![\w+/-])(?=[\w+/-]*?(?:abcdefgh|01234567|example|placeholder))[\w+/-]+",
)

# Filters out words, paths and identifiers, whose runs of digits or same-case letters are longer
# than this on average.
_MAX_MEAN_RUN = 4

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@cache
def _entropy_increments(window: int) -> list[float]:
    """Precompute the change in `n * log2(n)` when a character count goes from `n` to `n + 1`."""
    return [(n + 1) * log2(n + 1) - n * log2(n or 1) for n in range(window)]


def window_entropies(candidate: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy in bits of each sliding window, in O(1) time per window."""
    counts = defaultdict(int)
    total = 0.0
    increments = _entropy_increments(window)
    for index, incoming_char in enumerate(candidate):
        if index >= window:
            outgoing_char = candidate[index - window]
            counts[outgoing_char] -= 1
            total -= increments[counts[outgoing_char]]
        total += increments[counts[incoming_char]]
        counts[incoming_char] += 1
        if index >= window - 1:
            yield log2(window) - total / window


def _find_high_entropy_ranges(
    candidate: str, rule: CharacterClass
) -> Iterator[tuple[int, int]]:
    """Yield merged high-entropy ranges, including gaps and margins shorter than one window."""
    ranges: list[list[int]] = []
    for start, entropy in enumerate(window_entropies(candidate, rule.window)):
        if entropy < rule.min_bits:
            continue
        if not ranges or start - ranges[-1][1] >= rule.window:
            ranges.append([start if start >= rule.window else 0, 0])
        end = start + rule.window
        ranges[-1][1] = end if len(candidate) - end >= rule.window else len(candidate)
    for start, end in ranges:
        run_counts = [
            len(re.findall(f"[{group}]+", candidate[start:end]))
            for group in rule.groups
        ]
        if all(run_counts) and sum(run_counts) * _MAX_MEAN_RUN >= end - start:
            yield start, end


def _find_entropy_spans(text: str) -> Iterator[Span]:
    for rule in CHARACTER_CLASSES:
        for match in re.finditer(f"[{rule.alphabet}]{{{rule.window},}}", text):
            for start, end in _find_high_entropy_ranges(match[0], rule):
                yield Span(rule.kind, match.start() + start, match.start() + end)


def find_secrets(text: str, allow_list: Sequence[str] = ALLOW_LIST) -> list[Span]:
    """Return the findings in `text`, sorted by start offset and then in `FINDING_KINDS` order."""
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    if entropy_spans := sorted(
        _find_entropy_spans(text), key=lambda span: span.start - span.end
    ):
        covered = bytearray(len(text))
        allowed = (
            match.span()
            for pattern in allow_list
            for match in re.finditer(pattern, text)
        )
        for start, end in (*allowed, *(span[1:] for span in spans)):
            covered[start:end] = b"\1" * (end - start)
        for span in entropy_spans:
            if covered.find(0, span.start, span.end) >= 0:
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                spans.append(span)
    return sorted(spans, key=lambda span: (span.start, FINDING_KINDS.index(span.kind)))


def scan_secrets(
    documents: DataFrame, allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Return `doc_id` and `spans` (`kind`, `start`, `end`) for each row, including duplicates.

    A high-entropy span is suppressed if it is fully covered by `allow_list` regex matches or by
    other findings. Null and empty texts have no spans. Scanning needs no shuffle.
    """
    run_patterns = (f"[{rule.alphabet}]{{{rule.window}}}" for rule in CHARACTER_CLASSES)
    # Prefilter whole batches in linear time. Every text that has a finding matches this regex.
    prefilter_regex = "|".join([f"(?i:{_KEYWORDS})", "AKIA", *run_patterns])

    def scan_batch(texts: pa.Array) -> pa.Array:
        prefiltered = zip(
            texts, pc.match_substring_regex(texts, prefilter_regex).to_pylist()
        )
        findings = [
            find_secrets(text.as_py(), allow_list) if hit else []
            for text, hit in prefiltered
        ]
        return pa.array(findings, _SPANS_TYPE)

    schema = "array<struct<kind: string, start: bigint, end: bigint>>"
    spans = apply_text_udf(documents.sparkSession, scan_batch, schema)
    return documents.select("doc_id", spans.alias("spans"))
