"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

All levels share one weight vector, and ordered thresholds separate them:
``P(level > j) = sigmoid(score - threshold[j])``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_ITERATIONS = 400
_DECAY_RATE = 0.98
_MIN_GAP = 1e-3


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``height`` rows in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.height
        ).astype(float)

    def transposed_times(self, vector: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * vector[self.rows], num_columns
        ).astype(float)


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(level > j)`` for each score and each threshold ``j``."""
    return np.exp(-np.logaddexp(0, thresholds - scores[:, None]))


def fit_cumulative_link(
    features: SparseRows,
    num_features: int,
    levels: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximising the L1-penalised likelihood of ``levels`` (0, 1, ..., all present).

    Uses proximal gradient descent with RMSProp-style per-parameter step sizes, so that rare features also converge.
    """
    cumulative_probs = (
        np.cumsum(np.bincount(levels, sample_weights))[:-1] / sample_weights.sum()
    )
    parameters = np.concatenate(
        [np.zeros(num_features), np.log(cumulative_probs / (1 - cumulative_probs))]
    )
    weights = parameters[:num_features]
    thresholds = parameters[num_features:]
    squared_grad_sum = np.zeros_like(parameters)
    rows = np.arange(features.height)
    spacing = _MIN_GAP * np.arange(len(cumulative_probs))
    for _ in range(_NUM_ITERATIONS):
        exceedance = np.pad(
            exceedance_probabilities(features.times(weights), thresholds),
            [(0, 0), (1, 1)],
            constant_values=(1, 0),
        )
        lower = exceedance[rows, levels]
        upper = exceedance[rows, levels + 1]
        # Factor the likelihood lower - upper as lower * (1 - upper) * (1 - exp(-gap)) so gradients cannot overflow.
        gap_grad = (
            1
            / np.expm1(
                np.minimum(np.diff(thresholds, prepend=-np.inf, append=np.inf), 700)
            )[levels]
        )
        threshold_grad = np.bincount(
            levels, sample_weights * (1 - lower + gap_grad), len(cumulative_probs) + 2
        )
        threshold_grad -= np.bincount(
            levels + 1, sample_weights * (upper + gap_grad), len(cumulative_probs) + 2
        )
        weight_grad = features.transposed_times(
            sample_weights * (lower + upper - 1), num_features
        )
        gradient = np.concatenate([weight_grad, threshold_grad[1:-1]])
        squared_grad_sum = _DECAY_RATE * squared_grad_sum + gradient**2
        step_size = 1 / np.sqrt(squared_grad_sum + 1)
        parameters -= step_size * gradient
        weights[:] = np.sign(weights) * np.maximum(
            np.abs(weights) - penalty * step_size[:num_features], 0
        )
        thresholds[:] = np.maximum.accumulate(thresholds - spacing) + spacing
    return weights, thresholds
