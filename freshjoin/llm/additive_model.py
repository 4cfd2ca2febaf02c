"""A generalized additive model with pairwise interactions for binary classification.

The log-odds are a sum of values from lookup tables: one per binned feature and one per selected
feature pair. The tables are learned by cyclic boosting. For each term in turn, a shallow tree
restricted to that term's features is fitted to the residuals and added to its table.
See Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions",
2013.
"""

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

Term = tuple[int, ...]
"""Feature indices: one for a main effect, or two for a pairwise interaction."""

_LeafRegion = tuple[slice, ...]


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for fitting an `AdditiveModel`."""

    bins: int = 32
    pairs: int = 8
    cycles: int = 60
    pair_cycles: int = 30
    learning_rate: float = 0.05
    ridge: float = 1.0
    """L2 regularization strength. Shrinks the values of leaves with few samples toward zero."""


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    edges: list[np.ndarray]
    """Inclusive upper bin edges for each feature, excluding the last bin."""
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row of `features`."""
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return logistic(log_odds)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    Args:
        features: one row per sample. With no samples, the model always predicts 0.5.
        labels: 0 or 1.
        weights: relative sample weights, normalized internally to a mean of 1.
    """
    if not len(labels):
        return AdditiveModel(0.0, [], {})
    quantiles = np.linspace(0, 1, config.bins + 1)[1:-1]
    edges = [np.unique(np.quantile(column, quantiles)) for column in features.T]
    booster = _Booster(
        _bin_features(features, edges), labels, weights / weights.mean(), config
    )
    feature_indices = range(len(edges))
    tables = booster.boost([(index,) for index in feature_indices], config.cycles)
    pairs = sorted(combinations(feature_indices, 2), key=booster.gain, reverse=True)[
        : config.pairs
    ]
    tables |= booster.boost(pairs, config.pair_cycles)
    return AdditiveModel(booster.intercept, edges, tables)


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [
        np.searchsorted(bin_edges, column)
        for bin_edges, column in zip(edges, features.T)
    ]


class _Booster:
    """Boosting state: the training samples and their current log-odds."""

    def __init__(
        self,
        bins: list[np.ndarray],
        labels: np.ndarray,
        weights: np.ndarray,
        config: BoostingConfig,
    ):
        self._bins = bins
        self._labels = labels
        self._weights = weights
        self._boosting = config
        self.intercept = float(
            np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5))
        )
        self._move_to(np.full(len(labels), self.intercept))

    def boost(self, terms: list[Term], cycles: int) -> dict[Term, np.ndarray]:
        tables = {term: np.zeros(self._shape(term)) for term in terms}
        cell_indices = {term: self._cells(term) for term in terms}
        for _ in range(cycles):
            for term in terms:
                step = (
                    self._boosting.learning_rate
                    * self._tree(term, cell_indices[term])[0]
                )
                tables[term] += step
                self._move_to(self._log_odds + step.ravel()[cell_indices[term]])
        return tables

    def gain(self, term: Term) -> float:
        """Estimate the loss reduction from fitting one tree on `term`."""
        return self._tree(term, self._cells(term))[1]

    def _move_to(self, log_odds: np.ndarray) -> None:
        probabilities = logistic(log_odds)
        self._log_odds = log_odds
        self._residuals = self._weights * (self._labels - probabilities)
        self._curvatures = self._weights * probabilities * (1 - probabilities)

    def _shape(self, term: Term) -> tuple[int, ...]:
        return (self._boosting.bins,) * len(term)

    def _cells(self, term: Term) -> np.ndarray:
        return np.ravel_multi_index(
            [self._bins[feature] for feature in term], self._shape(term)
        )

    def _tree(self, term: Term, cell_indices: np.ndarray) -> tuple[np.ndarray, float]:
        """Fit the best shallow tree and return its Newton step, as a lookup table, and its gain."""
        shape = self._shape(term)
        ridge = self._boosting.ridge
        residuals, hessians = (
            np.bincount(cell_indices, values, np.prod(shape)).reshape(shape)
            for values in (self._residuals, self._curvatures)
        )
        find_best_split = (
            _find_best_univariate_split if len(term) == 1 else _find_best_pairwise_split
        )
        step = np.zeros(shape)
        for leaf in find_best_split(residuals, hessians, ridge):
            step[leaf] = residuals[leaf].sum() / (hessians[leaf].sum() + ridge)
        return step, float((step * residuals).sum())


def _find_best_univariate_split(
    residuals: np.ndarray, hessians: np.ndarray, ridge: float
) -> list[_LeafRegion]:
    """Return the leaf regions of the best tree with up to two splits on one feature."""

    def sum_by_leaf(histogram: np.ndarray) -> list[np.ndarray]:
        cumulative = histogram.cumsum()
        return [
            cumulative[:, None],
            np.triu(cumulative - cumulative[:, None]),
            cumulative[-1] - cumulative,
        ]

    gains = np.triu(
        _compute_split_gains(sum_by_leaf(residuals), sum_by_leaf(hessians), ridge)
    )
    low, high = np.add(np.unravel_index(gains.argmax(), gains.shape), 1)
    return [(slice(low),), (slice(low, high),), (slice(high, None),)]


def _find_best_pairwise_split(
    residuals: np.ndarray, hessians: np.ndarray, ridge: float
) -> list[_LeafRegion]:
    """Return the leaf regions of the best tree with one split on each of two features.

    The splits are optimized jointly because, in a pure interaction, neither has any gain alone.
    """

    def sum_by_leaf(histogram: np.ndarray) -> list[np.ndarray]:
        top_left = histogram.cumsum(0).cumsum(1)
        top, left = top_left[:, -1:], top_left[-1:, :]
        return [
            top_left,
            top - top_left,
            left - top_left,
            top_left[-1, -1] - top - left + top_left,
        ]

    gains = _compute_split_gains(sum_by_leaf(residuals), sum_by_leaf(hessians), ridge)
    row, column = np.add(np.unravel_index(gains.argmax(), gains.shape), 1)
    return list(
        product((slice(row), slice(row, None)), (slice(column), slice(column, None)))
    )


def _compute_split_gains(
    residuals: list[np.ndarray], hessians: list[np.ndarray], ridge: float
) -> np.ndarray:
    return sum(
        residual**2 / (hessian + ridge)
        for residual, hessian in zip(residuals, hessians)
    )
