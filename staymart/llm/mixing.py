"""Resample a corpus to match target token shares per domain, using soft domain membership.

A document with `t` tokens, domain posteriors `p` and sampling rate `r` is expected to contribute
`r * t * p[d]` tokens to domain `d`. The rates minimise the squared errors between domain totals and
targets, each normalised by the domain's available tokens, subject to `0 <= r <= max_rate`.

Rates are fitted by accelerated projected gradient (Beck and Teboulle, 2009). Each step is one Spark
aggregation that returns a value per domain. A rate depends only on the document's posteriors and
the gradient history, so rates are recomputed rather than stored or shuffled. Documents with equal
posteriors receive identical updates and are pre-aggregated. Tokens are whitespace-delimited words.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    floor,
    from_json,
    greatest,
    inline,
    least,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from staymart.llm.domains import DomainClassifier
from staymart.llm.tasks import to_list_array, apply_text_udf
from staymart.llm.words import Words
from staymart.sources.scratch import held

_POSTERIOR_DECIMALS = 6


@dataclass(frozen=True)
class Mixture:
    """Target domain weights for a sample containing `token_share` of the corpus's tokens.

    Weights are normalised to sum to 1 over the classifier's domains; missing weights default to 0.
    A `max_rate` of 1 disables oversampling. If `max_rate` makes the targets infeasible, the solver
    finds the closest least-squares fit.
    """

    weights: Mapping[str, float]
    token_share: float = 1.0
    max_rate: float = 4.0

    def __post_init__(self):
        if min([self.token_share, self.max_rate, *self.weights.values()]) < 0:
            raise ValueError("weights, token_share and max_rate must not be negative")


@dataclass
class RatePlan:
    """Solver history (momentum and per-domain gradient at each step) and resulting token totals."""

    first_rate: float
    max_rate: float
    steps: list[tuple[float, list[float]]] = field(default_factory=list)
    target_tokens: dict[str, float] = field(default_factory=dict)
    expected_tokens: dict[str, float] = field(default_factory=dict)

    def rate(self, posteriors: Column) -> Column:
        """Compute a document's sampling rate from its posteriors by replaying the solver steps."""

        def apply_step(state: Column, step: Column) -> Column:
            gradient_terms = transform(
                posteriors, lambda posterior, index: posterior * step[index + 1]
            )
            lookahead_rate = state["now"] + step[0] * (state["now"] - state["before"])
            updated_rate = aggregate(
                gradient_terms, lookahead_rate, lambda rate, term: rate - term
            )
            projected_rate = least(greatest(updated_rate, lit(0.0)), lit(self.max_rate))
            return struct(projected_rate.alias("now"), state["now"].alias("before"))

        # Encode all steps as a single literal to keep the query plan small.
        steps_json = str([[momentum, *gradient] for momentum, gradient in self.steps])
        steps = from_json(lit(steps_json), "array<array<double>>")
        initial_state = struct(
            *(lit(self.first_rate).alias(name) for name in ("now", "before"))
        )
        return aggregate(steps, initial_state, apply_step)["now"]


def _membership_column(documents: DataFrame, classifier: DomainClassifier) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        words = Words.between_spaces(texts)
        posteriors = to_list_array(
            classifier.posteriors(words).round(_POSTERIOR_DECIMALS)
        )
        return pa.StructArray.from_arrays(
            [words.counts, posteriors], ["n_tokens", "posteriors"]
        )

    schema = "n_tokens bigint, posteriors array<double>"
    return apply_text_udf(documents.sparkSession, score_batch, schema).alias("member")


def compute_memberships(
    documents: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `posteriors` (in `classifier.domains` order) for each row.

    Null or empty texts get zero tokens and the prior probabilities. Duplicate rows are preserved.
    """
    scored_documents = documents.select(
        "doc_id", _membership_column(documents, classifier)
    )
    return scored_documents.select("doc_id", "member.*")


def _compute_domain_totals(
    token_counts: DataFrame, rate: Column, n_domains: int
) -> np.ndarray:
    weighted_counts = token_counts.select(
        "posteriors", (col("n_tokens") * rate).alias("tokens")
    )
    domain_sums = (
        F.sum(col("tokens") * col("posteriors")[index]) for index in range(n_domains)
    )
    return np.array(
        [total or 0.0 for total in weighted_counts.agg(*domain_sums).first()]
    )


def fit_rates(
    memberships: DataFrame,
    domains: list[str],
    mixture: Mixture,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> RatePlan:
    """Fit sampling rates over all `memberships`, the output of `compute_memberships`.

    Stops early once the totals plateau or match the targets within `tolerance`, relative to the
    token budget. The returned plan records the target and expected totals. If no known domain has
    a weight, all documents get the same rate.
    """
    plan = RatePlan(
        float(min(mixture.token_share, mixture.max_rate)), float(mixture.max_rate)
    )
    weights = np.array([mixture.weights.get(domain, 0.0) for domain in domains])
    if not weights.any():
        return plan
    aggregated = memberships.groupBy("posteriors").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    with held(aggregated) as token_counts:
        available_tokens = _compute_domain_totals(token_counts, lit(1.0), len(domains))
        targets = weights / weights.sum() * mixture.token_share * available_tokens.sum()
        abs_tolerance = tolerance * targets.sum()
        totals = prev_totals = available_tokens * plan.first_rate
        for step in range(max_steps):
            # Normalising by each domain's available tokens gives the gradient a Lipschitz constant of 1.
            momentum = step / (step + 3)
            gradient = (
                totals + momentum * (totals - prev_totals) - targets
            ) / np.maximum(available_tokens, 1)
            plan.steps.append((momentum, gradient.tolist()))
            rate, recent_change = (
                plan.rate(col("posteriors")),
                np.abs(totals - prev_totals).max(),
            )
            prev_totals, totals = totals, _compute_domain_totals(
                token_counts, rate, len(domains)
            )
            recent_change += np.abs(totals - prev_totals).max()
            if (
                np.abs(totals - targets).max() <= abs_tolerance
                or recent_change <= abs_tolerance / 10
            ):
                break
    plan.target_tokens = dict(zip(domains, targets.tolist()))
    plan.expected_tokens = dict(zip(domains, totals.tolist()))
    return plan


def copies(rate: Column, doc_id: Column, seed: int = 0) -> Column:
    """Stochastically round `rate` to a copy count, hashing the id so retries are deterministic."""
    uniform = shiftrightunsigned(xxhash64(lit(seed), doc_id), 32) / 2.0**32
    return floor(rate + uniform).cast("int")


def resample(
    documents: DataFrame, classifier: DomainClassifier, plan: RatePlan, seed: int = 0
) -> DataFrame:
    """Emit each row unchanged, once per sampled copy. Texts are rescored to avoid a shuffle."""
    scored_documents = documents.select(
        struct("*").alias("row"), _membership_column(documents, classifier)
    )
    n_copies = copies(plan.rate(col("member.posteriors")), col("row.doc_id"), seed)
    return scored_documents.select(inline(array_repeat("row", n_copies)))
