"""A generalised additive model with pairwise interactions (Lou et al., KDD 2012 and 2013).

    log odds = intercept + sum of table[bin of one feature] + sum of table[bins of two features]

The lookup tables are learned by cyclic boosting: for each term in turn, a shallow tree is fitted to
the residuals, scaled by the learning rate and added to that term's table. The trees are discarded.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

# Number of feature bins merged into each row or column of an interaction table.
_PAIR_COARSENING_FACTOR = 4
# Added to a leaf's Hessian to shrink leaves with few rows towards 0.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for binning, interaction selection and boosting."""

    bins: int = 64
    pairs: int = 6
    rounds: int = 40
    pair_rounds: int = 15
    learning_rate: float = 0.08


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _gain(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return gradient**2 / (curvature + _L2_PENALTY)


def _fit_feature_tree(
    gradient: np.ndarray, curvature: np.ndarray, depth: int = 2
) -> np.ndarray:
    """Fit a greedy tree to one feature's histogram and return the Newton step for each bin."""
    if depth == 0 or len(gradient) == 1:
        return np.full(len(gradient), gradient.sum() / (curvature.sum() + _L2_PENALTY))
    left = gradient.cumsum()[:-1], curvature.cumsum()[:-1]
    right = gradient.sum() - left[0], curvature.sum() - left[1]
    split = 1 + np.argmax(_gain(*left) + _gain(*right))
    sides = slice(None, split), slice(split, None)
    return np.concatenate(
        [_fit_feature_tree(gradient[s], curvature[s], depth - 1) for s in sides]
    )


def _quadrant_sums(histogram: np.ndarray) -> np.ndarray:
    """Return the four quadrant sums for every pair of split points in a 2D histogram."""
    top_left = histogram.cumsum(axis=0).cumsum(axis=1)
    top = top_left[:, -1:]
    left = top_left[-1:, :]
    total = top_left[-1, -1]
    return np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left]
    )


def _quadrant_gains(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return _gain(_quadrant_sums(gradient), _quadrant_sums(curvature)).sum(axis=0)


def _fit_interaction_tree(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Return the per-cell Newton step of the best tree that splits each of two features once."""
    row, column = np.unravel_index(
        _quadrant_gains(gradient, curvature).argmax(), gradient.shape
    )
    leaves = (_quadrant_sums(gradient) / (_quadrant_sums(curvature) + _L2_PENALTY))[
        :, row, column
    ]
    rows, columns = np.indices(gradient.shape)
    return leaves[2 * (rows > row) + (columns > column)]


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return quantile bin edges, placed at midpoints between adjacent distinct values."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.zeros(0)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    lower_indices = np.unique(
        np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2)
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


@dataclass
class AdditiveModel:
    """A binary classifier. `tables` maps each term (1 or 2 feature indices) to its lookup table."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> "AdditiveModel":
        """Fit to a feature matrix and 0/1 labels. With no training rows, the model predicts 0.5."""
        prior = (labels.sum() + 1) / (len(labels) + 2)
        edges = [_bin_edges(column, params.bins) for column in features.T]
        model = cls(float(np.log(prior / (1 - prior))), edges)
        trainer = _Trainer(model, features, labels, params.learning_rate)
        trainer.boost(
            [(index,) for index in range(len(edges))], _fit_feature_tree, params.rounds
        )
        pairs = sorted(
            combinations(range(len(edges)), 2), key=trainer.interaction, reverse=True
        )
        trainer.boost(pairs[: params.pairs], _fit_interaction_tree, params.pair_rounds)
        return model

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T)
        ]

    def cells(
        self, term: tuple[int, ...], bins: list[np.ndarray]
    ) -> tuple[np.ndarray, list[int]]:
        """Return each row's flat index into a term's table, and the shape of that table."""
        step = _PAIR_COARSENING_FACTOR if len(term) > 1 else 1
        shape = [len(self.edges[index]) // step + 1 for index in term]
        return (
            np.ravel_multi_index([bins[index] // step for index in term], shape),
            shape,
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of the positive class for each row."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.take(self.cells(term, bins)[0])
        return _sigmoid(log_odds)

    def to_json(self) -> str:
        state = {
            "intercept": self.intercept,
            "edges": self.edges,
            "terms": [*self.tables.items()],
        }
        return json.dumps(state, default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> "AdditiveModel":
        state = json.loads(text)
        tables = {tuple(term): np.array(table) for term, table in state["terms"]}
        return cls(state["intercept"], list(map(np.array, state["edges"])), tables)


class _Trainer:
    """Adds terms to a model, keeping the log odds of the training rows up to date."""

    def __init__(
        self, model: AdditiveModel, features: np.ndarray, labels: np.ndarray, lr: float
    ):
        self._model = model
        self._labels = labels
        self._rate = lr
        self._bins = model.bins(features)
        self._log_odds = np.full(len(labels), model.intercept)

    def _histograms(self, cells: np.ndarray, shape: list[int]) -> list[np.ndarray]:
        """Sum the gradient and curvature (negative Hessian) of the log likelihood in each cell."""
        probs = _sigmoid(self._log_odds)
        weights = self._labels - probs, probs * (1 - probs)
        return [
            np.bincount(cells, weight, np.prod(shape)).reshape(shape)
            for weight in weights
        ]

    def interaction(self, pair: tuple[int, int]) -> float:
        """Score a feature pair by the best gain of one interaction tree on the residuals."""
        return _quadrant_gains(
            *self._histograms(*self._model.cells(pair, self._bins))
        ).max()

    def boost(
        self, terms: list[tuple[int, ...]], fit_tree: Callable, rounds: int
    ) -> None:
        cells_by_term = {term: self._model.cells(term, self._bins) for term in terms}
        for _ in range(rounds):
            for term, (cells, shape) in cells_by_term.items():
                step = self._rate * fit_tree(*self._histograms(cells, shape))
                self._model.tables[term] = self._model.tables.get(term, 0) + step
                self._log_odds += step.take(cells)
