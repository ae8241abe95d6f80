"""Token IDs must match the tokenizer's own output and round-trip through the token store."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staymart.llm import range_coder, tokenizing
from staymart.llm.token_store import Block, CorruptBlockError, read_tokens, write_tokens
from tests.llm.rows import EDGE_CASE_TEXTS, documents, generate_text

EDGE_CASE_CHARS = [*" \n\t\r.,'sé1<\u00a0\u0085\u2003\u3000\x1c"]
EDGE_CASE_CHARS += ["  ", "\n\n", "word", "'ll", "<|endoftext|>"]


@pytest.fixture(
    scope="module", params=[False, True], ids=["specials", "specials as text"]
)
def encoders(request, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = request.param
    return tokenizing.PieceEncoder(tokenizer), tokenizing.PlainEncoder(tokenizer)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=25).map("".join), min_size=1
    )
)
def test_piece_encoder_matches_plain_encoder(encoders, texts):
    actual, expected = (
        encoder.encode(pa.array(["skipped", *texts])[1:]) for encoder in encoders
    )
    assert [array.tolist() for array in actual] == [
        array.tolist() for array in expected
    ]


def test_piece_cache_eviction_does_not_change_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_PIECES", 20)
    for seed in range(3):
        actual, expected = (
            encoder.encode(pa.array([generate_text(seed, 300)])) for encoder in encoders
        )
        assert actual[0].tolist() == expected[0].tolist()


def test_other_tokenizer_types_fall_back_to_plain_encoder(tokenizer_file):
    tokenizer_json = (
        Path(tokenizer_file).with_name("word_bpe_49k.json").read_text(encoding="utf-8")
    )
    assert isinstance(tokenizing.encoder_for(tokenizer_json), tokenizing.PlainEncoder)


@pytest.mark.parametrize("count", [0, 1, 511, 513, 60_000])
@pytest.mark.parametrize("vocabulary", [1, 3, range_coder.MAX_VOCABULARY])
def test_range_coder_round_trip(count, vocabulary):
    ids = np.random.default_rng(count).integers(0, vocabulary, count)
    assert range_coder.decode(range_coder.encode(ids)).tolist() == ids.tolist()


def test_range_coder_compresses_at_each_context_order():
    rng, count = np.random.default_rng(0), 100_000

    def bits_per_id(ids: np.ndarray) -> float:
        return 8 * len(range_coder.encode(ids)) / len(ids)

    skewed_ids = rng.choice(4000, count, p=[0.99, *[0.01 / 3999] * 3999])
    order1_ids = np.resize(rng.permutation(256), count)
    order2_ids = np.resize(rng.integers(0, 256, 2000), count)
    assert 8 < bits_per_id(rng.integers(0, 256, count)) < 8.3
    assert max(map(bits_per_id, (skewed_ids, order1_ids, order2_ids))) < 1


def test_rejects_out_of_range_ids():
    with pytest.raises(ValueError, match="token ids"):
        range_coder.encode(np.array([range_coder.MAX_VOCABULARY]))


def test_detects_corrupted_and_truncated_blocks():
    packed = Block(np.array([7]), np.array([40]), np.arange(40)).pack()
    for offset in range(len(packed)):
        # Simulate corruption with a bit flip and a truncation at each byte offset.
        flipped = packed[:offset] + bytes([packed[offset] ^ 1]) + packed[offset + 1 :]
        for corrupted in (flipped, packed[:offset]):
            with pytest.raises(CorruptBlockError):
                Block.unpack(corrupted)


def test_store_round_trip(spark, tmp_path, tokenizer_file):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(n, 5 * n) for n in range(40)),
    ]
    rows = [
        *zip(range(500, -500, -13), texts),
        (6, "twice"),
        (6, "twice"),
        (6, "and thrice"),
    ]
    store_dir = str(tmp_path / "store")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    write_tokens(
        documents(spark, [*rows, (None, "no id")]),
        store_dir,
        tokenizer_file,
        block_ids=3000,
    )

    expected, start = [], 0
    for doc_id, text in sorted((doc_id, text or "") for doc_id, text in rows):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, ids, zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(map(tuple, read_tokens(spark, store_dir).collect())) == expected
    assert spark.read.parquet(f"{store_dir}/blocks").count() > 3


def test_start_offsets_are_contiguous_across_shards(spark, tmp_path, tokenizer_file):
    session = spark.newSession()
    store_dir = str(tmp_path / "store")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_tokens(
        documents(session, [(n, "a") for n in range(60)]), store_dir, tokenizer_file
    )
    assert session.read.parquet(f"{store_dir}/shards").count() > 1
    start_offsets = read_tokens(session, store_dir).select("doc_id", "start").collect()
    assert dict(start_offsets) == {n: 2 * n for n in range(60)}


def test_empty_input_round_trip(spark, tmp_path, tokenizer_file):
    write_tokens(documents(spark, []), str(tmp_path / "store"), tokenizer_file)
    assert read_tokens(spark, str(tmp_path / "store")).collect() == []
