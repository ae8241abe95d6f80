"""Test quality scoring, evaluating the additive model on held-out rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import avg, expr

from staymart.llm import jobs
from staymart.llm.additive_model import AdditiveModel, BoostingParams
from staymart.llm.labelled import sample_labelled_documents
from staymart.llm.quality import drop_low_quality, fit_quality_model, score_quality
from staymart.llm.text_features import FEATURES, text_features
from tests.llm.rows import EDGE_CASE_TEXTS, documents, generate_text, table


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def test_text_features_match_known_values():
    empty_features, features = text_features(
        pa.array(["", "The cat, the CAT\nsat 1,5 #!"])
    )
    assert not empty_features.any()
    by_name = dict(zip(FEATURES, features))
    assert (by_name["words"], by_name["words_per_line"], by_name["capital_share"]) == (
        6,
        3,
        4 / 15,
    )
    assert (by_name["stop_word_share"], by_name["repeated_pair_share"]) == (
        2 / 6,
        1 / 6,
    )


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(0).normal(size=(6000, 4))
    targets = (features[:, 1] > 0) ^ (features[:, 3] > 0)

    def compute_accuracy(pairs: int) -> float:
        model = AdditiveModel.fit(
            features[:4000], targets[:4000], BoostingParams(pairs=pairs)
        )
        restored = AdditiveModel.from_json(model.to_json())
        return np.mean(
            (restored.probabilities(features[4000:]) > 0.5) == targets[4000:]
        )

    assert compute_accuracy(pairs=0) < 0.6 and compute_accuracy(pairs=1) > 0.95


def test_drops_low_quality_documents_and_scores_edge_cases(spark):
    texts = {n: generate_text(n, 40 + n) for n in range(300)}
    texts |= {n: texts[n].replace(" ", "### ") for n in range(0, 300, 6)}
    texts |= {n: "buy now " * (40 + n) for n in range(1, 300, 6)}
    texts[300] = f"{generate_text(1, 200)} {'buy now ' * 100_000}"
    label_rows = [
        *((n, int(n % 6 > 1)) for n in range(200)),
        (2, 1),
        (3, None),
        (None, 0),
        (999, 0),
    ]
    docs_df = documents(spark, texts.items())
    model = fit_quality_model(docs_df, labels(spark, label_rows))
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        n for n in texts if n % 6 > 1
    }

    edge_cases_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "x")]
    )
    scores = score_quality(edge_cases_df, model).collect()
    assert len(scores) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= row.score <= 1 for row in scores
    )
    assert dict(scores)[0] == dict(scores)[1] and dict(scores)[None] == dict(scores)[3]


def test_sample_size_is_bounded(spark):
    docs_df = documents(spark, [(n, "text") for n in range(50)])
    sample_df = sample_labelled_documents(
        docs_df, labels(spark, [(n, 1) for n in range(500)]), "quality", 10
    )
    assert sample_df.count() == 10


def test_empty_documents_and_labels(spark):
    model = fit_quality_model(documents(spark, []), labels(spark, []))
    assert score_quality(documents(spark, []), model).collect() == []
    assert score_quality(documents(spark, [(1, "any")]), model).first().score == 0.5


def test_job_meets_held_out_accuracy_threshold(spark, sample_market):
    scored_df = jobs.quality_scores(spark, sample_market).filter("held_out")
    labelled_df = scored_df.join(
        spark.read.parquet(f"{sample_market}/labels.parquet"), "doc_id"
    )
    assert labelled_df.agg(avg(expr("int(predicted = quality)"))).first()[0] >= 0.95
