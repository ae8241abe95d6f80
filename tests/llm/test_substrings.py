"""Test anchor-based substring deduplication against a brute-force scan of every window."""

import random
import re

import duckdb
import pytest

from staymart.llm import jobs, sql
from staymart.llm.substrings import difference_cover, remove_repeated_passages
from tests.compare import assert_same_rows
from tests.llm.rows import EDGE_CASE_TEXTS, documents, generate_text


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def brute_force(texts: dict, window: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(texts.items()):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        remaining_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        result.append((doc_id, remaining_words, len(words), len(removed)))
    return result


@pytest.mark.parametrize("period", range(1, 21))
def test_any_two_offsets_have_common_shift_into_difference_cover(period):
    cover = set(difference_cover(period))
    residues = range(period)
    for i in residues:
        for j in residues:
            assert any(
                {(i + shift) % period, (j + shift) % period} <= cover
                for shift in residues
            )


@pytest.mark.parametrize(("window", "period"), [(20, 13), (7, 7)])
def test_passage_removal_matches_brute_force(spark, window, period):
    rng = random.Random(window)
    source_words = generate_text(0, 3000).split()
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(source_words),
        "la " * 500,
        "tick tock\n" * 40,
        *[generate_text(1, 60)] * 40,
    ]
    for n in range(170):
        start = rng.randrange(2900)
        length = window + rng.choice([-1, 0, 0, 1, 30])
        passage = "\t".join(source_words[start : start + length])
        texts.append(
            f"{generate_text(100 + n, n % 14)} {passage} {generate_text(-n, n % 3)}"
        )
    texts += [" ".join(rng.choices("ab", k=400)) for _ in range(8)]
    texts.append(f"{generate_text(999, 120_000)} {texts[7]}")
    rng.shuffle(texts)
    texts = dict(enumerate(texts, -5))
    actual = remove_repeated_passages(
        documents(spark, texts.items()), window, period
    ).collect()
    assert all(
        sum(span.end - span.start for span in r.removed) == r.n_removed for r in actual
    )
    actual = [
        (row.doc_id, split_words(row.text), row.n_words, row.n_removed)
        for row in actual
    ]
    assert sorted(actual) == brute_force(texts, window)


def test_preserves_whitespace_and_handles_duplicate_and_null_ids(spark):
    rows = [
        *[(1, "a b c")] * 2,
        (2, " x\n\na b  c\ny\n"),
        (3, "a b c"),
        (3, "a"),
        (None, "q"),
    ]
    actual_df = remove_repeated_passages(documents(spark, rows), window=3, period=2)
    assert_same_rows(
        actual_df.select("doc_id", "text"), [(1, "a b c"), (2, " x\n\ny\n"), (3, "")]
    )


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, tiny_market):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tiny_market}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql.REPEATED_PASSAGES).fetchall()
    assert_same_rows(jobs.repeated_passages(spark, tiny_market), expected)
