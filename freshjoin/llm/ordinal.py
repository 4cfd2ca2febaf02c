"""Cumulative-link ordinal regression on sparse features.

A single weight vector maps each example to a latent score. Grades are the intervals between
ordered thresholds: P(grade > k) = logistic(score - thresholds[k]). See McCullagh, "Regression
Models for Ordinal Data", 1980. L1 regularization keeps the weights sparse.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from freshjoin.llm.additive_model import logistic

_ENTRIES_PER_BATCH = 1 << 18
_SELECTION_ROUNDS = 6
_FEATURES_PER_SELECTION = 150
_OPTIMIZER_STEPS = 120
_LEARNING_RATE = 0.3


class SparseRows(NamedTuple):
    """A sparse matrix with `count` rows, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    count: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.count)
        for rows, columns, values in self.parts():
            np.add.at(sums, rows, weights[columns] * values)
        return sums

    def transposed_times(
        self, vector: np.ndarray, n_columns: int, power: int = 1
    ) -> np.ndarray:
        """Return `(X ** power).T @ vector`, where `X` is this matrix."""
        sums = np.zeros(n_columns)
        for rows, columns, values in self.parts():
            np.add.at(sums, columns, vector[rows] * values**power)
        return sums

    def only(self, columns: np.ndarray) -> "SparseRows":
        """Return the submatrix of the given columns, which must be in ascending order."""
        masks = [
            np.isin(indices, columns, kind="table") for _, indices, _ in self.parts()
        ]
        is_selected = np.concatenate(masks)
        reindexed = np.searchsorted(columns, self.columns[is_selected])
        return SparseRows(
            self.rows[is_selected], reindexed, self.values[is_selected], self.count
        )

    def parts(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Iterate over the entries in batches to limit the size of temporary arrays."""
        n_batches = len(self.rows) // _ENTRIES_PER_BATCH + 1
        return zip(
            *(
                np.array_split(arr, n_batches)
                for arr in (self.rows, self.columns, self.values)
            )
        )


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray
    """The `n_grades - 1` cut points, in ascending order."""

    def exceedance(self, features: SparseRows) -> np.ndarray:
        """Return P(grade > k) for each row and each grade k except the highest."""
        return logistic(features.times(self.weights)[:, None] - self.thresholds)


def fit_ordinal_model(
    features: SparseRows,
    n_features: int,
    grades: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> OrdinalModel:
    """Fit zero-based `grades` by maximum likelihood, with L1 regularization strength `penalty`.

    Each round optimises only a working set of features: those with a nonzero weight, and those
    whose gradient most exceeds the penalty. Examples are weighted by `sample_weights`.
    """
    weights = np.zeros(n_features)
    if not grades.any():
        return OrdinalModel(weights, np.empty(0))
    likelihood = _Likelihood(grades, sample_weights / sample_weights.mean())
    spacing = np.zeros(grades.max())
    working_set = np.empty(0, np.int64)
    norms = np.sqrt(
        features.transposed_times(np.ones(features.count), n_features, power=2) + 1
    )
    for _ in range(_SELECTION_ROUNDS + 1):
        weights[working_set], spacing = _run_proximal_adam(
            likelihood,
            features.only(working_set),
            weights[working_set],
            spacing,
            penalty,
        )
        score_grad, _ = likelihood.gradients(features.times(weights), spacing)
        excess = (
            np.abs(features.transposed_times(score_grad, n_features)) - penalty
        ) / norms
        candidates = np.flatnonzero((excess > 0) & (weights == 0))
        best = candidates[
            np.argsort(-excess[candidates], kind="stable")[:_FEATURES_PER_SELECTION]
        ]
        working_set = np.union1d(np.flatnonzero(weights), best)
    return OrdinalModel(weights, _spacing_to_thresholds(spacing))


def _spacing_to_thresholds(spacing: np.ndarray) -> np.ndarray:
    """Convert the first threshold and the log of each gap to thresholds that are always ordered."""
    return np.cumsum(np.append(spacing[0], np.exp(spacing[1:])))


class _Likelihood(NamedTuple):
    grades: np.ndarray
    importance: np.ndarray

    def gradients(
        self, scores: np.ndarray, spacing: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood's gradients with respect to `scores` and `spacing`."""
        cuts = np.concatenate([[-np.inf], _spacing_to_thresholds(spacing), [np.inf]])
        p_at_least = logistic(scores - cuts[self.grades])
        p_above = logistic(scores - cuts[self.grades + 1])
        # The probability of a grade is p_at_least * (1 - p_above) * (1 - exp(-gap)).
        gap_grad = 1 / np.expm1(np.minimum(np.diff(cuts), 100))[self.grades]
        cut_grad = np.bincount(
            self.grades, self.importance * (1 - p_at_least + gap_grad), len(cuts)
        )
        cut_grad -= np.bincount(
            self.grades + 1, self.importance * (p_above + gap_grad), len(cuts)
        )
        spacing_grad = np.cumsum(cut_grad[-2:0:-1])[::-1] * np.append(
            1, np.exp(spacing[1:])
        )
        return self.importance * (p_at_least + p_above - 1), spacing_grad


def _run_proximal_adam(
    likelihood: _Likelihood,
    features: SparseRows,
    weights: np.ndarray,
    spacing: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run Adam, soft-thresholding the weights after each step to apply the L1 penalty."""
    size = len(weights)
    params = np.append(weights, spacing)
    penalties = np.append(np.full(size, penalty), np.zeros(len(spacing)))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _OPTIMIZER_STEPS + 1):
        score_grad, spacing_grad = likelihood.gradients(
            features.times(params[:size]), params[size:]
        )
        gradient = np.append(features.transposed_times(score_grad, size), spacing_grad)
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        learning_rate = _LEARNING_RATE * (1 - step / (_OPTIMIZER_STEPS + 1))
        step_sizes = learning_rate / (np.sqrt(second_moment / (1 - 0.9**step)) + 0.1)
        params -= step_sizes * first_moment / (1 - 0.8**step)
        params = np.sign(params) * np.maximum(
            np.abs(params) - step_sizes * penalties, 0
        )
    return params[:size], params[size:]
