"""Test fitted sampling rates against the target mixture and a grid search."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from staymart.llm.domains import fit_domain_classifier
from staymart.llm.mixing import Mixture, fit_rates, compute_memberships, resample
from tests.llm.rows import EDGE_CASE_TEXTS, documents, generate_text, table


def tags(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), domain=pa.string())


def get_fitted_rates(spark, n_tokens, posteriors, mixture) -> np.ndarray:
    memberships_df = spark.createDataFrame(
        pa.table({"n_tokens": n_tokens, "posteriors": list(posteriors)})
    )
    plan = fit_rates(memberships_df, list(mixture.weights), mixture)
    return np.array(
        memberships_df.select(plan.rate(col("posteriors"))).collect()
    ).ravel()


def test_rates_meet_targets_with_soft_memberships(spark):
    rng = np.random.default_rng(0)
    n_tokens = rng.integers(0, 900, 400)
    posteriors = rng.dirichlet([0.5, 0.1, 0.1], 400)
    rates = get_fitted_rates(
        spark, n_tokens, posteriors, Mixture({"a": 1, "b": 2, "c": 1}, 0.5)
    )
    assert rates.min() == 0 and rates.max() <= 4
    shares = (rates * n_tokens) @ posteriors / n_tokens.sum()
    assert shares == pytest.approx([0.125, 0.25, 0.125], abs=1e-3)


def test_infeasible_targets_yield_least_squares_solution(spark):
    n_tokens = np.array([900, 100])
    posteriors = np.array([[0.9, 0.1], [0.2, 0.8]])
    rates = get_fitted_rates(
        spark, n_tokens, posteriors, Mixture({"a": 1, "b": 1}, max_rate=2)
    )

    def compute_loss(candidates: np.ndarray) -> np.ndarray:
        return (
            ((candidates * n_tokens) @ posteriors - 500) ** 2 / (n_tokens @ posteriors)
        ).sum(-1)

    grid = np.stack(np.meshgrid(*[np.linspace(0, 2, 401)] * 2), axis=-1)
    assert rates[1] == 2 and compute_loss(rates) <= compute_loss(grid).min() * 1.0001


def test_classifies_and_resamples_end_to_end(spark):
    languages = {n: ("en", "en", "en", "en", "de", "fr")[n % 6] for n in range(1800)}
    rows = [(n, generate_text(n, 60, lang)) for n, lang in languages.items()]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, -10),
        (None, "the"),
        (-1, generate_text(1, 6) + generate_text(1, 6, "de")),
    ]
    docs_df = documents(spark, [*rows, rows[0], *edge_cases])
    labels_df = tags(spark, [*list(languages.items())[:300], (400, None), (None, "xx")])
    classifier = fit_domain_classifier(docs_df, labels_df, max_examples=200)
    memberships_df = compute_memberships(docs_df, classifier)

    posteriors = {row.doc_id: row.posteriors for row in memberships_df.collect()}
    assert all(sum(row) == pytest.approx(1, abs=1e-5) for row in posteriors.values())
    assert all(
        classifier.domains[np.argmax(posteriors[n])] == languages[n] for n in languages
    )
    assert posteriors[-10] == posteriors[-9] and max(posteriors[-10]) < 0.8

    plan = fit_rates(
        memberships_df,
        classifier.domains,
        Mixture({"en": 1, "de": 1, "fr": 2, "zh": 5}),
    )
    sample_df = resample(docs_df, classifier, plan)
    assert sample_df.columns == docs_df.columns
    doc_counts = Counter(row.doc_id for row in sample_df.collect())
    coalesced_sample_df = resample(docs_df.coalesce(1), classifier, plan)
    assert doc_counts == Counter(row.doc_id for row in coalesced_sample_df.collect())
    lang_counts = Counter(languages.get(doc_id) for doc_id in doc_counts.elements())
    assert [lang_counts[lang] for lang in ("en", "de", "fr")] == pytest.approx(
        [450, 450, 900], rel=0.1
    )

    mostly_german_df = documents(spark, [(1, generate_text(2, 200) + " und" * 300_000)])
    long_doc = compute_memberships(mostly_german_df, classifier).first()
    assert (long_doc.n_tokens, long_doc.posteriors) == (300_200, [1, 0, 0])


@pytest.mark.parametrize("rows", [[], [(1, "kept"), (2, None)]])
def test_sampling_rate_is_uniform_without_labels(spark, rows):
    docs_df = documents(spark, rows)
    classifier = fit_domain_classifier(docs_df, tags(spark, []))
    plan = fit_rates(
        compute_memberships(docs_df, classifier), classifier.domains, Mixture({"en": 1})
    )
    assert resample(docs_df, classifier, plan).count() == len(rows)
