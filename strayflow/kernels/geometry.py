"""Exact nearest-centre search."""

from __future__ import annotations

import numpy as np

from strayflow.kernels.arrays import ieee_arithmetic

# Process points in blocks so that the score matrix fits in the CPU cache.
_BLOCK_CELLS = 65_536


@ieee_arithmetic
def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances along the last axis.

    Terms are summed from left to right, so results do not depend on how the points are batched.
    """
    terms = points - others
    terms *= terms
    return np.sqrt(np.cumsum(terms, axis=-1, out=terms)[..., -1])


def nearest(
    points: np.ndarray, centers: np.ndarray, excluded: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the distance to it. Ties go to the lowest index.

    ``excluded`` gives, for each point, the index of one centre to skip.
    """
    indexes = np.empty(len(points), np.intp)
    min_distances = np.empty(len(points))
    norms = np.einsum("ij,ij->i", centers, centers)
    block_size = max(64, _BLOCK_CELLS // max(centers.shape))
    for start in range(0, len(points), block_size):
        block = slice(start, start + block_size)
        best = _search(
            points[block], centers, norms, None if excluded is None else excluded[block]
        )
        indexes[block], min_distances[block] = best, distances(
            points[block], centers[best]
        )
    return indexes, min_distances


@ieee_arithmetic
def _search(
    points: np.ndarray,
    centers: np.ndarray,
    norms: np.ndarray,
    excluded: np.ndarray | None,
) -> np.ndarray:
    """Rank centres by ``|c|^2 - 2 x.c`` using one matrix product, and resolve near-ties by exact distance.

    The product rounds differently from the distance itself, so a centre is pruned only if its score exceeds the
    best by more than the worst-case rounding error. Any remaining candidates are compared by exact distance.
    """
    tolerance = 8 * (points.shape[1] + 4) * np.finfo(np.float64).eps
    rows = np.arange(len(points))
    lower_bounds = points @ (-2 * centers.T)
    lower_bounds += (1 - tolerance) * norms
    if excluded is not None:
        lower_bounds[rows, excluded] = np.inf

    best = lower_bounds.argmin(axis=1)
    upper_bounds = lower_bounds[rows, best] + 2 * tolerance * (
        norms[best] + np.einsum("ij,ij->i", points, points)
    )
    upper_bounds[~np.isfinite(upper_bounds)] = np.inf
    is_pruned = lower_bounds > upper_bounds[:, None]
    if excluded is not None:
        is_pruned[rows, excluded] = True

    point_idx, center_idx = np.divmod(np.flatnonzero(~is_pruned), len(centers))
    best[point_idx] = center_idx
    is_near_tie = np.bincount(point_idx)[point_idx] > 1
    if is_near_tie.any():
        point_idx = point_idx[is_near_tie]
        center_idx = center_idx[is_near_tie]
        order = np.lexsort(
            (center_idx, distances(points[point_idx], centers[center_idx]), point_idx)
        )
        closest = order[np.flatnonzero(np.diff(point_idx, prepend=-1))]
        best[point_idx[closest]] = center_idx[closest]
    return best


def sums_by_position(
    points: np.ndarray, assignments: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum points by group. Row ``p`` of the result is the sum of the points assigned to index ``p``."""
    dimensions = points.shape[1]
    flat_idx = (assignments[:, None] * dimensions + np.arange(dimensions)).ravel()
    return (
        np.bincount(flat_idx, points.ravel(), num_groups * dimensions)
        .astype(np.float64)
        .reshape(num_groups, dimensions)
    )
