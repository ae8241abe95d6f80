"""Encode texts as token ids with the `tokenizers` library, caching the ids of repeated words."""

import json
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from staymart.llm.tasks import (
    to_binary_array,
    to_bytes_and_offsets,
    chunk_slices,
    lengths_to_offsets,
)

# Maximum number of pieces a worker caches between batches. Affects speed only, never the ids.
REMEMBERED_PIECES = 400_000
_REMEMBERED_PIECE_BYTES = 64

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"


class PlainEncoder:
    """Encoder that passes each full text directly to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        encoded = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )


class PieceEncoder:
    """Caching byte-level BPE encoder that matches `PlainEncoder` but is several times faster.

    Byte-level BPE never merges across the whitespace before a word, or between a word and a
    following full stop or comma. Texts are split into pieces at these boundaries, and only cache
    misses are tokenized.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._starts_word = np.arange(256) > 0x20
        self._starts_word[list(_WIDE_SPACE_LEADS)] = False
        for token in tokenizer.get_added_tokens_decoder().values():
            self._starts_word[ord(token.content[0])] = False
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    @staticmethod
    def suits(definition: dict) -> bool:
        """Return whether the tokenizer splits as this class assumes and covers every byte value."""
        pre_tokenizer = definition["pre_tokenizer"] or {}
        model = definition["model"]
        unsupported_options = (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        return (
            definition["normalizer"] is None
            and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(model.get(option) for option in unsupported_options)
            and sum(len(token) == 1 for token in model["vocab"]) >= 256
            and all(
                all(
                    "!" <= char <= "~" and char not in ".," for char in token["content"]
                )
                and not (token["lstrip"] or token["rstrip"] or token["single_word"])
                for token in definition["added_tokens"]
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        pieces, counts = zip(
            *(self._cut(texts[chunk]) for chunk in chunk_slices(texts))
        )
        n_cached = len(self._pieces)
        dict_array = pa.concat_arrays([self._pieces, *pieces]).dictionary_encode()
        self._ids = pa.concat_arrays(
            [self._ids, self._tokenize(dict_array.dictionary[n_cached:])]
        )
        self._pieces, piece_idx = dict_array.dictionary, dict_array.indices[n_cached:]
        ids = self._ids.take(piece_idx)
        self._forget_rare_pieces(piece_idx.to_numpy())
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[lengths_to_offsets(np.concatenate(counts))],
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into pieces and return them with the piece count per text."""
        data, offsets = to_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        space_idx = np.flatnonzero(
            ((data == ord(" ")) | (data == ord("\n"))) & ~is_boundary[1:]
        )
        space_idx = space_idx.compress(self._starts_word.take(data[1:].take(space_idx)))
        is_boundary[space_idx] = True
        is_boundary[space_idx.compress(data.take(space_idx) == ord("\n")) + 1] = True
        before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
        lowercase = data.take(before_punct) | 0x20
        is_boundary[
            before_punct.compress((lowercase >= ord("a")) & (lowercase <= ord("z"))) + 1
        ] = True
        bounds = np.flatnonzero(is_boundary)
        return to_binary_array(data, bounds), np.diff(np.searchsorted(bounds, offsets))

    def _tokenize(self, pieces: pa.Array) -> pa.ListArray:
        batches = batched(
            pieces.cast(pa.large_string()).to_numpy(zero_copy_only=False), 256
        )
        options = {"is_pretokenized": True, "add_special_tokens": False}
        encoded = (
            self._tokenizer.encode_batch_fast([batch], **options)[0].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), to_bytes_and_offsets(pieces)[1]
        )
        return pa.ListArray.from_arrays(bounds, ids)

    def _forget_rare_pieces(self, piece_idx: np.ndarray) -> None:
        use_counts = np.bincount(piece_idx, minlength=len(self._pieces))
        use_counts[: len(self._uses)] += self._uses
        keep_idx = np.flatnonzero(
            pc.binary_length(self._pieces).to_numpy() <= _REMEMBERED_PIECE_BYTES
        )
        if len(keep_idx) > REMEMBERED_PIECES:
            keep_idx = keep_idx[
                np.argsort(-use_counts[keep_idx], kind="stable")[:REMEMBERED_PIECES]
            ]
        self._pieces, self._ids = self._pieces.take(keep_idx), self._ids.take(keep_idx)
        self._uses = use_counts[keep_idx]


@lru_cache(maxsize=1)
def encoder_for(
    definition: str, specials_as_text: bool = False
) -> PlainEncoder | PieceEncoder:
    """Return an encoder for the contents of a `tokenizer.json`, cached per worker across tasks.

    With `specials_as_text`, special tokens that appear in a document are encoded as ordinary text.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = specials_as_text
    return (
        PieceEncoder if PieceEncoder.suits(json.loads(definition)) else PlainEncoder
    )(tokenizer)
