"""Weighted summaries of point sets, and k-means clustering on those summaries.

Based on Ailon, Jaiswal and Monteleoni, "Streaming k-means approximation" (2009), and Arthur and
Vassilvitskii, "k-means++: the advantages of careful seeding" (2007).
"""

from __future__ import annotations

import numpy as np

from strayflow.kernels.arrays import ieee_arithmetic
from strayflow.kernels.geometry import nearest, sums_by_position

_SEEDING_TRIALS = 4
_LLOYD_ITERATIONS = 25
_LLOYD_MIN_GAIN = 1e-3

# Distances are capped at this value so that the sum of the sampling weights stays finite.
_MAX_DISTANCE = 1e140


def condense(
    points: np.ndarray, weights: np.ndarray, max_points: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce weighted points to at most ``max_points``, preserving their total weight and mean.

    Anchors are sampled in batches of increasing size, favouring points far from all existing anchors. Each anchor
    is then replaced by the weighted mean of the points nearest to it.
    """
    if len(points) <= max_points:
        return points, weights
    anchors = points[:0]
    cells = np.zeros(len(points), np.intp)
    min_distances = np.full(len(points), np.inf)
    while (
        len(anchors) < max_points
        and (sampling_weights := _sampling_weights(weights, min_distances)).any()
    ):
        batch_size = min(
            1 + len(anchors),
            max_points - len(anchors),
            np.count_nonzero(sampling_weights),
        )
        new_anchors = points[
            np.argpartition(
                -sampling_weights / rng.exponential(size=len(sampling_weights)),
                batch_size - 1,
            )[:batch_size]
        ]
        anchor_idx, new_distances = nearest(points, new_anchors)
        is_closer = new_distances < min_distances
        cells[is_closer], min_distances[is_closer] = (
            len(anchors) + anchor_idx[is_closer],
            new_distances[is_closer],
        )
        anchors = np.vstack([anchors, new_anchors])
    return _cell_means(points, weights, anchors, cells)


def fit_centers(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    restarts: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most ``k`` centres and their weights from the lowest-cost of ``restarts`` weighted k-means runs."""
    runs = [
        _run_lloyd(points, weights, _init_centers(points, weights, k, rng))
        for _ in range(restarts)
    ]
    _, centers, center_weights = min(runs, key=lambda run: run[0])
    return centers, center_weights


@ieee_arithmetic
def _init_centers(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialise centres with greedy k-means++: sample several candidates per centre and keep the lowest-cost one."""
    selected, min_distances = [], np.full(len(points), np.inf)
    while (
        len(selected) < k
        and (sampling_weights := _sampling_weights(weights, min_distances)).any()
    ):
        candidates = rng.choice(
            len(points), _SEEDING_TRIALS, p=sampling_weights / sampling_weights.sum()
        )
        candidate_distances = [
            np.minimum(min_distances, _lengths(points - points[i])) for i in candidates
        ]
        best = int(
            np.argmin(
                [
                    _sampling_weights(weights, distances).sum()
                    for distances in candidate_distances
                ]
            )
        )
        selected.append(candidates[best])
        min_distances = candidate_distances[best]
    return points[selected]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    cost = np.inf
    for _ in range(_LLOYD_ITERATIONS):
        cells, min_distances = nearest(points, centers)
        centers, center_weights = _cell_means(points, weights, centers, cells)
        previous_cost = cost
        cost = _sampling_weights(weights, min_distances).sum()
        if cost >= (1 - _LLOYD_MIN_GAIN) * previous_cost:
            break
    return cost, centers, center_weights


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _sampling_weights(weights: np.ndarray, distances: np.ndarray) -> np.ndarray:
    return weights * np.minimum(distances, _MAX_DISTANCE) ** 2


@ieee_arithmetic
def _cell_means(
    points: np.ndarray, weights: np.ndarray, anchors: np.ndarray, cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted mean and total weight of each non-empty Voronoi cell.

    Averaging offsets from the anchor keeps the mean exact when the points are identical.
    """
    cell_weights = np.bincount(cells, weights, len(anchors))
    offsets = (points - anchors[cells]) * (weights / cell_weights[cells])[:, None]
    means = anchors + sums_by_position(offsets, cells, len(anchors))
    return (
        np.where(np.isfinite(means), means, anchors)[cell_weights > 0],
        cell_weights[cell_weights > 0],
    )
