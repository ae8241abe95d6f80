"""Vectorised word splitting and hashing for batches of texts."""

from collections.abc import Iterable
from enum import IntEnum
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from staymart.llm.tasks import to_bytes_and_offsets, lengths_to_offsets

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# Words longer than this many bytes are rare, so they are hashed one at a time.
_LONG_WORD_THRESHOLD = 96


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every input bit affects every output bit."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, width: int, multiplier: int = _GOLDEN_RATIO
) -> np.ndarray:
    """Hash the n-gram of `width` words at each start index. `multiplier` must be odd."""
    combined = hashes.take(starts)
    for offset in range(1, width):
        combined *= multiplier
        combined += hashes[offset:].take(starts)
    return mix64(combined)


def lookup(hashes: np.ndarray, known_hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in `known_hashes`, or -1 if it is missing."""
    return pc.index_in(hashes, pa.array(known_hashes)).fill_null(-1).to_numpy()


def _append_newlines(texts: pa.Array) -> pa.Array:
    """Append a newline to each text so that words never span adjacent texts."""
    return pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")


class Words:
    """The words in a batch of texts, stored as ordered spans of `units` (bytes or code points).

    Text `n` starts at unit `offsets[n]` and word `bounds[n]`. Its last unit is an appended newline.
    """

    def __init__(
        self,
        units: np.ndarray,
        offsets: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ):
        self.units = units
        self.offsets = offsets
        self.starts = starts
        self.ends = ends
        self.bounds = np.searchsorted(starts, offsets)
        self.counts = np.diff(self.bounds)

    @classmethod
    def of_classes(
        cls, units: np.ndarray, offsets: np.ndarray, classes: np.ndarray
    ) -> "Words":
        """Build words from runs of units that share the same non-zero class."""
        is_boundary = classes != 0
        is_boundary[1:] = classes[1:] != classes[:-1]
        run_starts = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(classes.take(run_starts) != 0)
        return cls(
            units, offsets, run_starts.take(word_runs), run_starts[1:].take(word_runs)
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace without normalising them."""
        data, offsets = to_bytes_and_offsets(_append_newlines(texts))
        return cls.of_classes(
            data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )

    def joined(self, is_start: np.ndarray) -> "Words":
        """Merge consecutive words, starting a new span wherever `is_start` is true."""
        starts = self.starts.compress(is_start)
        ends = self.ends.compress(np.roll(is_start, -1))
        return Words(self.units, self.offsets, starts, ends)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self)) - np.repeat(self.bounds[:-1], self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte chunks."""
        data = self.units.tobytes() + bytes(8)
        uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        starts = self.starts * self.units.itemsize
        sizes = self.ends * self.units.itemsize - starts
        first_chunk = uint64_view[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
        hashes = mix64(first_chunk ^ sizes.view(np.uint64) * _GOLDEN_RATIO)
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_THRESHOLD, 8):
            bytes_left = sizes.take(pending) - offset
            chunk = uint64_view[starts.take(pending) + offset] & _LOW_BYTE_MASKS.take(
                bytes_left, mode="clip"
            )
            hashes[pending] = mix64(hashes.take(pending) ^ chunk)
            pending = pending.compress(bytes_left > 8)
        for idx in pending:
            hashes[idx] = xxh64_intdigest(data[starts[idx] : starts[idx] + sizes[idx]])
        return hashes

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word scalars or vectors for each text. Texts with no words sum to 0."""
        nonempty_idx = np.flatnonzero(self.counts)
        sums = np.add.reduceat(values, self.bounds[nonempty_idx])
        totals = np.zeros((len(self.counts), *values.shape[1:]), sums.dtype)
        totals[nonempty_idx] = sums
        return totals


class CharClass(IntEnum):
    """Character classes. Uncased letters are treated as lowercase."""

    LOWER = 0
    UPPER = 1
    DIGIT = 2
    SPACE = 3
    LINE_END = 4
    SENTENCE_END = 5
    PUNCTUATION = 6
    SYMBOL = 7


@cache
def _unicode_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to character class and to lowercase code point."""
    lowercase = np.arange(0x110000, dtype=np.uint32)
    characters = lowercase.copy().view("U1")
    classes = np.full(len(characters), CharClass.SYMBOL, np.uint8)
    classes[np.strings.isalpha(characters)] = CharClass.LOWER
    classes[np.strings.isupper(characters)] = CharClass.UPPER
    classes[np.strings.isdecimal(characters)] = CharClass.DIGIT
    classes[np.strings.isspace(characters)] = CharClass.SPACE
    classes[ord("\n")] = CharClass.LINE_END
    classes[list(map(ord, ".!?…。"))] = CharClass.SENTENCE_END
    classes[list(map(ord, ",;:'\"()-–—‘’“”«»¿¡、，"))] = CharClass.PUNCTUATION
    for code_point in np.flatnonzero(classes == CharClass.UPPER):
        lowercase[code_point] = ord(chr(code_point).lower()[0])
    return classes, lowercase


class CharacterBatch:
    """Code points and character classes for a batch of texts, with a newline after each text."""

    def __init__(self, texts: pa.Array):
        texts = _append_newlines(texts)
        joined = str(to_bytes_and_offsets(texts)[0].data, "utf-8")
        self.points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.intp)
        self.offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        self.kinds = _unicode_tables()[0].take(self.points)

    def words(self) -> Words:
        """Split into lowercased words and numbers like 1,250.5. Other characters are delimiters."""
        is_number = self.kinds == CharClass.DIGIT.value
        between_digits = np.flatnonzero(is_number[:-2] & is_number[2:]) + 1
        is_number[
            between_digits[np.isin(self.points[between_digits], (ord("."), ord(",")))]
        ] = True
        classes = (self.kinds <= CharClass.UPPER.value).view(np.int8) - is_number.view(
            np.int8
        )
        return Words.of_classes(
            _unicode_tables()[1].take(self.points), self.offsets, classes
        )


def word_list_hashes(words: Iterable[str]) -> np.ndarray:
    """Hash a list of words consistently with `CharacterBatch.words`."""
    return CharacterBatch(pa.array([" ".join(words)])).words().hashes
