"""Features for the text quality classifier, computed independently for each full text."""

from functools import cache

import numpy as np
import pyarrow as pa

from staymart.llm.stop_words import STOP_WORDS
from staymart.llm.tasks import group_bounds
from staymart.llm.words import (
    CharacterBatch,
    CharClass,
    Words,
    lookup,
    window_hashes,
    word_list_hashes,
)

FEATURES = (
    "words",
    "mean_word_length",
    "short_word_share",
    "stop_word_share",
    "distinct_word_share",
    "commonest_word_share",
    "repeated_pair_share",
    "repeated_phrase_share",
    "words_per_line",
    "sentence_ends_per_word",
    "punctuation_per_word",
    "capital_share",
    "digit_share",
    "symbol_share",
    "space_share",
)

_SHORT_WORD, _PHRASE_WORDS = 3, 5
_HASH_BITS = 40


@cache
def _stop_word_hashes() -> np.ndarray:
    return word_list_hashes(STOP_WORDS)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _ngram_repetition_stats(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the duplicate n-gram count and the highest n-gram frequency for each text."""
    starts = np.flatnonzero(words.remaining >= width)
    hashes = (window_hashes(words.hashes, starts, width) >> 64 - _HASH_BITS).view(
        np.int64
    )
    keys = np.sort(words.owners.take(starts) << _HASH_BITS | hashes)
    bounds = group_bounds(keys)
    text_idx = keys.take(bounds[:-1]) >> _HASH_BITS
    counts = np.diff(bounds)
    max_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_counts, text_idx, counts)
    return np.bincount(text_idx, counts - 1, len(max_counts)), max_counts


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURES` per text. An empty text yields all zeros."""
    characters = CharacterBatch(texts)
    words = characters.words()
    text_lengths = np.diff(characters.offsets)
    bins = (
        np.repeat(np.arange(len(texts)) * len(CharClass), text_lengths)
        + characters.kinds
    )
    class_counts = (
        np.bincount(bins, minlength=len(texts) * len(CharClass))
        .reshape(-1, len(CharClass))
        .T
    )
    n_words = words.counts
    word_lengths = words.ends - words.starts
    is_stop_word = lookup(words.hashes, _stop_word_hashes()) >= 0
    n_duplicates, max_counts = _ngram_repetition_stats(words, 1)
    features = {
        "words": n_words,
        "mean_word_length": _safe_divide(words.sum_by_text(word_lengths), n_words),
        "short_word_share": _safe_divide(
            words.sum_by_text(word_lengths <= _SHORT_WORD), n_words
        ),
        "stop_word_share": _safe_divide(words.sum_by_text(is_stop_word), n_words),
        "distinct_word_share": _safe_divide(n_words - n_duplicates, n_words),
        "commonest_word_share": _safe_divide(max_counts, n_words),
        "repeated_pair_share": _safe_divide(
            _ngram_repetition_stats(words, 2)[0], n_words
        ),
        "repeated_phrase_share": _safe_divide(
            _ngram_repetition_stats(words, _PHRASE_WORDS)[0], n_words
        ),
        "words_per_line": _safe_divide(n_words, class_counts[CharClass.LINE_END]),
        "sentence_ends_per_word": _safe_divide(
            class_counts[CharClass.SENTENCE_END], n_words
        ),
        "punctuation_per_word": _safe_divide(
            class_counts[CharClass.PUNCTUATION], n_words
        ),
        "capital_share": _safe_divide(
            class_counts[CharClass.UPPER],
            class_counts[CharClass.UPPER] + class_counts[CharClass.LOWER],
        ),
        "digit_share": _safe_divide(class_counts[CharClass.DIGIT], text_lengths - 1),
        "symbol_share": _safe_divide(class_counts[CharClass.SYMBOL], text_lengths - 1),
        "space_share": _safe_divide(class_counts[CharClass.SPACE], text_lengths - 1),
    }
    return np.column_stack([features[name] for name in FEATURES])
