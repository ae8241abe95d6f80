"""Test the output of each corpus pipeline stage, and that all stages tolerate edge-case rows."""

import pyarrow as pa

import corpus_pipeline
from staymart.sources.scratch import materialise
from tests.llm.rows import EDGE_CASE_TEXTS, generate_text, table

QUESTION = generate_text(9999, 30)


def write_corpus(spark, data_dir, doc_rows, label_rows, benchmark_rows) -> str:
    tables = {
        "documents": table(
            spark, doc_rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string()
        ),
        "labels": table(spark, label_rows, doc_id=pa.int64(), quality=pa.int32()),
        "benchmark": table(spark, benchmark_rows, item_id=pa.int64(), text=pa.string()),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    languages = {n: ("en", "en", "en", "en", "de", "fr")[n % 6] for n in range(240)}
    clean = [
        (n, generate_text(n, 100 + n, lang), lang) for n, lang in languages.items()
    ]
    low_quality = [
        (n, generate_text(n, 150).replace(" ", "$$$ "), "en") for n in range(300, 360)
    ]
    duplicates = [(400 + n, text, None) for n, text, _ in clean[:20]]
    contaminated = [
        (n, f"{generate_text(n, 150)} {QUESTION}", "en") for n in range(500, 505)
    ]
    edge_cases = [
        (600 + n, text, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 100_000)])
    ]
    rows = [
        *clean,
        *low_quality,
        *duplicates,
        *contaminated,
        *edge_cases,
        clean[0],
        (None, generate_text(700, 150), "en"),
    ]
    labels = [
        *((n, 1) for n in range(200)),
        *((n, 0) for n in range(300, 340)),
        (201, None),
    ]
    data_dir = write_corpus(spark, tmp_path, rows, labels, [(1, QUESTION)])

    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == source_df.columns
        docs_df = materialise(stage(spark, docs_df, data_dir))
        ids_by_stage.append(
            sorted(row.doc_id for row in docs_df.filter("doc_id < 600").collect())
        )
    filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids, encoded_ids = (
        ids_by_stage
    )
    assert filtered_ids == [0, *range(240), *range(400, 420), *range(500, 505)]
    assert deduplicated_ids == [*range(240), *range(500, 505)]
    assert decontaminated_ids == [*range(240)]
    n_english = sum(languages[n] == "en" for n in mixed_ids)
    assert 70 < n_english < 125 and len(mixed_ids) - n_english > 55
    assert encoded_ids == mixed_ids


def test_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
