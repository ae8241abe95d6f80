"""Normalise texts to templates by replacing numbers, names and units with typed placeholders.

"Mia walks 3 km before she rests" and "Omar Haddad walks twenty-five miles before he rests" share
the template "NAME walks NUMBER UNIT before PRONOUN rests". Case and punctuation are ignored.
"""

from dataclasses import dataclass
from enum import IntEnum
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from staymart.llm.stop_words import STOP_WORDS
from staymart.llm.tasks import lengths_to_offsets
from staymart.llm.words import (
    CharacterBatch,
    CharClass,
    Words,
    lookup,
    mix64,
    window_hashes,
    word_list_hashes,
)


class WordRole(IntEnum):
    """A word's role in a template. Roles after `PRONOUN` are slots, whose values are tracked."""

    LITERAL = 0
    PRONOUN = 1
    NUMBER = 2
    NAME = 3
    UNIT = 4


# Words with a fixed role. Any other word is treated as a name if it is in title case.
_WORD_LISTS = {
    WordRole.PRONOUN: "he she him her his hers himself herself",
    WordRole.NUMBER: """zero one two three four five six seven eight nine ten eleven twelve thirteen
        fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
        eighty ninety hundred thousand million billion dozen half twice double triple""",
    WordRole.UNIT: """mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres
        centimeter centimeters inch inches ft foot feet yard yards mile miles mph
        mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
        ml liter liters litre litres gallon gallons cup cups pint pints
        second seconds minute minutes hour hours day days week weeks month months year years
        cent cents dollar dollars euro euros yen rupees percent degree degrees celsius fahrenheit
        watt watts volt volts kb mb gb""",
    WordRole.LITERAL: " ".join(sorted(STOP_WORDS))
    + """ how what when where who whose why each every then later now next finally given suppose
        let find calculate compute determine solve write does do did""",
}

# Placeholder-only windows, as in a table of figures, are too generic to indicate a match.
_MIN_LITERALS = 2
_PLACEHOLDERS = mix64(np.arange(len(WordRole)))


@cache
def _build_role_lookup() -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and roles of the listed words, with the default role appended."""
    hashes_by_role = {
        role: word_list_hashes(words.split()) for role, words in _WORD_LISTS.items()
    }
    roles = np.repeat(
        [*hashes_by_role, WordRole.LITERAL], [*map(len, hashes_by_role.values()), 1]
    )
    return np.concatenate(list(hashes_by_role.values())), roles.astype(np.uint8)


@dataclass(frozen=True)
class TokenizedBatch:
    """The words in a batch of texts, with a role and a token hash for each word."""

    words: Words
    roles: np.ndarray
    tokens: np.ndarray
    verbatim: bool

    def windows(
        self, width: int, start_mask: np.ndarray | bool = True
    ) -> tuple[np.ndarray, ...]:
        """Return the start indices and hashes of the n-grams that begin where `start_mask` is true.

        Template n-grams with fewer than `_MIN_LITERALS` literal words are skipped.
        """
        starts = np.flatnonzero(start_mask & (self.words.remaining >= width))
        if not self.verbatim:
            prefix_sums = lengths_to_offsets(self.roles == WordRole.LITERAL)
            literal_counts = prefix_sums[width:].take(starts) - prefix_sums.take(starts)
            starts = starts.compress(literal_counts >= _MIN_LITERALS)
        return starts, window_hashes(self.tokens, starts, width)

    @cached_property
    def slots(self) -> np.ndarray:
        """The position where each slot's value first occurs in its text, or -1 for non-slots."""
        keys = self.words.hashes + mix64(self.words.owners)
        is_slot = self.roles > WordRole.PRONOUN
        _, first_idx, inverse = np.unique(
            keys[is_slot], return_index=True, return_inverse=True
        )
        slots = np.full(len(keys), -1, np.int32)
        slots[is_slot] = self.words.positions[is_slot][first_idx][inverse]
        return slots

    @cached_property
    def shapes(self) -> np.ndarray:
        """A fingerprint of each text, invariant under consistent renaming of slot values."""
        position_hashes = mix64(self.words.positions << 32 | self.slots + 1)
        return self.words.sum_by_text(mix64(self.tokens ^ position_hashes)).view(
            np.int64
        )


def _value_start_mask(
    words: Words, roles: np.ndarray, is_digit: np.ndarray
) -> np.ndarray:
    """Return a mask that is false for words that continue a multi-word value.

    Examples of such values are "Mary Ann", "twenty-five", "2 million" and "3/4".
    """
    same_role = (roles[1:] == roles[:-1]) & np.isin(
        roles[1:], (WordRole.NAME, WordRole.NUMBER)
    )
    candidates = (
        np.flatnonzero(same_role & (words.starts[1:] == words.ends[:-1] + 1)) + 1
    )
    separators = words.units[words.starts[candidates] - 1].view("U1")
    is_continuation = np.where(
        is_digit[candidates],
        np.isin(separators, ("/", ":")),
        np.isin(separators, (" ", "-")),
    )
    is_start = np.ones(len(words), bool)
    is_start[candidates[is_continuation]] = False
    return is_start


def readings(texts: pa.Array) -> tuple[TokenizedBatch, TokenizedBatch]:
    """Tokenize texts verbatim and as templates, where each multi-word value becomes one token."""
    characters = CharacterBatch(texts)
    words = characters.words()
    lookup_hashes, lookup_roles = _build_role_lookup()
    lookup_idx = lookup(words.hashes, lookup_hashes)
    first_class, second_class = (
        characters.kinds[offset:].take(words.starts) for offset in (0, 1)
    )
    roles = lookup_roles.take(lookup_idx)
    roles[
        (lookup_idx < 0)
        & (first_class == CharClass.UPPER)
        & (second_class == CharClass.LOWER)
    ] = WordRole.NAME
    roles[first_class == CharClass.DIGIT] = WordRole.NUMBER
    tokens = np.where(roles == WordRole.LITERAL, words.hashes, _PLACEHOLDERS[roles])
    is_start = _value_start_mask(words, roles, first_class == CharClass.DIGIT)
    return (
        TokenizedBatch(words, roles, words.hashes, verbatim=True),
        TokenizedBatch(
            words.joined(is_start), roles[is_start], tokens[is_start], verbatim=False
        ),
    )
