"""Test secret scanning. All credentials in this file are fake and grant no access."""

import random
import string
from collections import Counter
from hashlib import sha256
from math import log2

import pytest

from staymart.llm import jobs
from staymart.llm.secret_scan import Span, find_secrets, scan_secrets, window_entropies
from tests.llm.rows import EDGE_CASE_TEXTS, documents, generate_text

BASE62 = string.ascii_letters + string.digits


def random_string(alphabet: str, length: int, seed: int = 0) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


HEX = random_string("0123456789abcdef", 40)
KEY = random_string(BASE62, 40)


def test_rolling_entropy_matches_naive_computation():
    text = random_string("aabcdefgh", 300)
    windows = (Counter(text[start : start + 20]) for start in range(281))
    expected = [
        -sum(n / 20 * log2(n / 20) for n in counts.values()) for counts in windows
    ]
    assert list(window_entropies(text, 20)) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("𝔘 PassWord': 'hunter2hunter2'", [("assign", 2, 28)]),
        ("token=short ſecret=12345678", []),
        ("token=secret:12345678", []),
        ("AKIA" + "A" * 11 + " AKIA" + "A" * 12, [("access", 16, 32)]),
        ("a" * 31 + " " + "a" * 32, [("hex", 32, 64)]),
        (f"apikey={HEX}", [("assign", 0, 47), ("hex", 7, 47)]),
        (f"é {KEY} é", [("entropy_base64", 2, 42)]),
        (HEX.upper(), [("entropy_hex", 0, 40)]),
        (f"commit {HEX}", [("hex", 7, 47)]),
        (f"commit {HEX.upper()} sha384-{KEY} data:image/png;base64,{KEY} {BASE62}", []),
        (
            "AbstractSingletonProxyFactoryBean2 /docs/2020/How-To-Fix-Quick-Jumbled-Logs",
            [],
        ),
    ],
)
def test_finds_expected_secret_spans(text, expected):
    assert find_secrets(text) == [Span(*span) for span in expected]


@pytest.mark.parametrize("alphabet", [BASE62 + "+/", "0123456789ABCDEF", BASE62[26:]])
def test_detects_nearly_all_random_keys(alphabet):
    assert (
        sum(
            bool(find_secrets(random_string(alphabet, 40, seed))) for seed in range(300)
        )
        >= 280
    )


def test_sliding_window_finds_key_inside_padding():
    (span,) = find_secrets("x" * 500 + KEY + "x" * 500)
    assert 490 <= span.start <= 500 and 540 <= span.end <= 550


def test_custom_allow_list_suppresses_findings():
    assert find_secrets(f"pk_{KEY}", allow_list=[r"pk_\w+"]) == []


def test_job_handles_edge_case_rows(spark, tmp_path):
    long_text = generate_text(0, 120_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{long_text} {HEX} {KEY}"),
        *[(None, f"token={HEX}")] * 2,
    ]
    documents(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    findings = jobs.secret_findings(spark, str(tmp_path)).collect()
    by_id = {row.doc_id: row[1:] for row in findings}
    offset = len(long_text) + 1

    def sha256_hex(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    assert len(findings) == len(rows)
    assert all(
        by_id[n] == (0, 0, 0, sha256_hex(""), "") for n in range(len(EDGE_CASE_TEXTS))
    )
    assert by_id[None] == (
        1,
        0,
        1,
        sha256_hex("assign:0:46,hex:6:46"),
        "assign:0:46,hex:6:46",
    )
    hex_span = f"hex:{offset}:{offset + 40}"
    assert by_id[20] == (
        0,
        0,
        1,
        sha256_hex(hex_span),
        f"{hex_span},entropy_base64:{offset + 41}:{offset + 81}",
    )


def test_empty_input(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
