"""Classify texts by domain using naive Bayes over hashed word features."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from staymart.llm.labelled import sample_labelled_documents
from staymart.llm.tasks import map_chunks
from staymart.llm.words import Words
from staymart.sources.scratch import held

_BUCKET_BITS = 14
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Reserved bucket that stores a domain's example count alongside its word counts.
_EXAMPLE_COUNT_BUCKET = _NUM_BUCKETS
# Caps the model at 16 MiB, since it is collected to the driver and sent to every task.
MAX_DOMAINS = 256


def _buckets(words: Words) -> np.ndarray:
    return (words.hashes >> 64 - _BUCKET_BITS).view(np.int64)


@dataclass(frozen=True)
class DomainClassifier:
    """A naive Bayes model: log priors by domain, and log likelihoods by word bucket and domain."""

    domains: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def posteriors(self, words: Words) -> np.ndarray:
        """Return each text's probability distribution over domains, or the priors if it is empty.

        Words in a text are far from independent, so the log likelihood is divided by the square
        root of the word count. This avoids overconfident predictions on short and mixed texts.
        """
        log_likelihood = words.sum_by_text(
            self.log_likelihoods.take(_buckets(words), axis=0)
        )
        scores = (
            self.log_priors
            + log_likelihood / np.sqrt(np.maximum(words.counts, 1))[:, None]
        )
        odds = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
        return odds / odds.sum(axis=1, keepdims=True)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for domain in batch["label"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["label"], domain))
            counts = np.bincount(
                _buckets(Words.between_spaces(texts)), minlength=_NUM_BUCKETS + 1
            )
            counts[_EXAMPLE_COUNT_BUCKET] = len(texts)
            totals[domain] = totals.get(domain, 0) + counts
    for domain, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        domains = pa.repeat(domain, len(nonzero))
        yield pa.record_batch(
            {"domain": domains, "bucket": nonzero, "count": counts[nonzero]}
        )


def fit_domain_classifier(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DomainClassifier:
    """Fit a classifier on at most `max_examples` rows of `labels` (`doc_id`, `domain`).

    Words are counted on the executors. With no usable labels, the classifier has no domains.
    Raises `ValueError` if there are more than `MAX_DOMAINS` domains.
    """
    sample = sample_labelled_documents(documents, labels, "domain", max_examples)
    examples = sample.select(col("label").cast("string"), "text")
    partials = map_chunks(
        examples, _count_words, "domain string, bucket bigint, count bigint"
    )
    with held(
        partials.groupBy("domain", "bucket").agg(F.sum("count").alias("count"))
    ) as totals:
        if totals.filter(col("bucket") == _EXAMPLE_COUNT_BUCKET).count() > MAX_DOMAINS:
            raise ValueError(f"the labels name more than {MAX_DOMAINS} domains")
        count_table = totals.toArrow()
    domains = sorted(count_table["domain"].unique().to_pylist())
    domain_indices = pc.index_in(
        count_table["domain"], pa.array(domains, pa.string())
    ).to_numpy()
    counts = np.zeros((_NUM_BUCKETS + 1, len(domains)))
    counts[count_table["bucket"].to_numpy(), domain_indices] = count_table[
        "count"
    ].to_numpy()

    # Smooth towards the pooled distribution so small domains are not penalised for unseen words.
    pooled = counts[:_NUM_BUCKETS].sum(axis=1, keepdims=True) + 1
    pooled /= pooled.sum()
    smoothed = counts[:_NUM_BUCKETS] + 0.1 * _NUM_BUCKETS * pooled
    log_ratios = np.log(smoothed / smoothed.sum(axis=0) / pooled)
    return DomainClassifier(
        domains, np.log(counts[_EXAMPLE_COUNT_BUCKET]), log_ratios.astype(np.float32)
    )
