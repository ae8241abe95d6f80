"""Test that copied and re-parameterised questions are flagged, unlike near misses or clean text."""

import pyarrow as pa
import pytest

from staymart.llm import decontamination, jobs
from staymart.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.rows import EDGE_CASE_TEXTS, documents, generate_text, table

# Synthetic benchmark questions written for these tests.
WALK_TEMPLATE = "{} walks {} {} to meet {} at the old mill. How far does {} walk if {} meets {} halfway?"
BAKE_TEMPLATE = "{} buys {} {} of flour and uses {} of it. How much flour has {} left?"
BENCHMARK_ITEMS = [
    (1, WALK_TEMPLATE.format("Mia", 3, "km", "Tom", "Mia", "Tom", "her")),
    (2, generate_text(77, 40)),
    (3, "name the largest known moon"),
    (4, "Why not?"),
    (5, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"),
    (6, WALK_TEMPLATE.format("Eva", 8, "km", "Ben", "Eva", "Ben", "her")),
    (7, None),
    (8, ""),
    (2, generate_text(77, 40)),
    (
        9,
        BAKE_TEMPLATE.format(
            "Anna Maria Berg", "two hundred", "grams", "3/4", "Anna Maria Berg"
        ),
    ),
]

CONTAMINATED_TEXTS = [
    (1, BENCHMARK_ITEMS[0][1]),
    (6, BENCHMARK_ITEMS[5][1]),
    (
        1,
        WALK_TEMPLATE.format("Omar", "1,250.5", "miles", "Lena", "Omar", "Lena", "him"),
    ),
    (1, WALK_TEMPLATE.format("Zoë", "twelve", "feet", "Émile", "Zoë", "Émile", "her")),
    (2, BENCHMARK_ITEMS[1][1].upper().replace(" ", " — \n")),
    (2, BENCHMARK_ITEMS[1][1].lower()),
    (2, " ".join(BENCHMARK_ITEMS[1][1].split()[9:22])),
    (
        2,
        " ".join(
            "changed" if n % 9 == 8 else w
            for n, w in enumerate(BENCHMARK_ITEMS[1][1].split())
        ),
    ),
    (3, "Name the largest known moon!"),
    (5, BENCHMARK_ITEMS[4][1]),
    (
        1,
        WALK_TEMPLATE.format(
            "Li Na", "twenty-five", "km", "Jean-Luc", "Li Na", "Jean-Luc", "her"
        ),
    ),
    (9, BAKE_TEMPLATE.format("Piet", 5, "pounds", "half", "Piet")),
    (9, BENCHMARK_ITEMS[-1][1].upper()),
]
NEAR_DUPLICATES = [
    WALK_TEMPLATE.format("Omar", 9, "miles", "Lena", "Piet", "Ruth", "him"),
    WALK_TEMPLATE.format("Omar", 9, "miles", "Omar", "Omar", "Omar", "him"),
    WALK_TEMPLATE.format("Li Na", 9, "miles", "Li Wei", "Li Jun", "Li Min", "him"),
    " ".join(BENCHMARK_ITEMS[1][1].split()[9:20]),
    "Why not?",
    " ".join(map(str, range(100, 140))),
]


def benchmark(spark, rows=BENCHMARK_ITEMS):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


@pytest.mark.parametrize("large", [False, True], ids=["small benchmark", "as if large"])
def test_flags_only_contaminated_documents(spark, monkeypatch, large):
    if large:
        monkeypatch.setattr(decontamination, "_BROADCAST_WINDOWS", 0)
        monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", 1)
    snippets = [*CONTAMINATED_TEXTS, *((None, text) for text in NEAR_DUPLICATES)]
    cases = [
        (item_id, f"{generate_text(1, 30)} {text} {generate_text(2, 30)}")
        for item_id, text in snippets
    ]
    cases += [
        *((None, text) for text in EDGE_CASE_TEXTS),
        *[CONTAMINATED_TEXTS[0]] * 30,
    ]
    docs_df = documents(spark, [(n, text) for n, (_, text) in enumerate(cases)])
    by_id = {
        r.doc_id: r for r in flag_contaminated(docs_df, benchmark(spark)).collect()
    }
    assert [by_id[n].item_id for n in range(len(cases))] == [
        item_id for item_id, _ in cases
    ]
    assert all(row.contaminated == (row.n_items > 0) for row in by_id.values())
    assert (by_id[2].matched_words, by_id[2].slot_consistency) == (
        by_id[2].item_words,
        1,
    )


def test_finds_overlap_at_end_of_long_text(spark):
    text = f"{generate_text(3, 150_000)} {BENCHMARK_ITEMS[1][1]}"
    (overlap,) = find_overlaps(
        documents(spark, [(1, text)]), benchmark(spark)
    ).collect()
    assert text[overlap.start : overlap.end].endswith(BENCHMARK_ITEMS[1][1].rstrip("."))


def test_drop_contaminated_preserves_clean_rows(spark):
    rows = [
        (None, BENCHMARK_ITEMS[1][1]),
        (2, None),
        *[(1, BENCHMARK_ITEMS[0][1]), (3, "ok")] * 2,
    ]
    docs_df = documents(spark, rows)
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3, 3]


def test_empty_tables(spark):
    assert flag_contaminated(documents(spark, []), benchmark(spark)).collect() == []
    docs_df = documents(spark, [(1, BENCHMARK_ITEMS[0][1])])
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == 1


def test_job_flags_all_exact_substring_matches(spark, sample_market):
    items, docs = (
        spark.read.parquet(f"{sample_market}/{name}.parquet").collect()
        for name in ("benchmark", "documents")
    )
    expected_ids = {
        row.doc_id for row in docs if any(item.text in row.text for item in items)
    }
    flagged = (
        jobs.benchmark_contamination(spark, sample_market)
        .filter("contaminated")
        .collect()
    )
    assert expected_ids and expected_ids <= {row.doc_id for row in flagged}
    assert all(row.verbatim_words >= 13 for row in flagged)
