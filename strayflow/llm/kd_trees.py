"""A two-level kd-tree: a global tree partitions space across tasks, and a local tree indexes each task's points."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from strayflow.llm.vectorized import lengths_to_offsets, ranges

_LEAF_POINTS = 32


class SpacePartitioner:
    """Partitions the entire space with ``depth`` levels of splits at the medians of a sample, which may be empty."""

    def __init__(self, sample: np.ndarray, depth: int) -> None:
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        self._highs = np.full((1, sample.shape[1]), np.inf)
        self._lows, partitions = -self._highs, [sample]
        for _ in range(depth):
            axes, thresholds = map(np.array, zip(*map(_find_median_split, partitions)))
            self._levels.append((axes, thresholds))
            self._lows, self._highs = self._lows.repeat(2, axis=0), self._highs.repeat(
                2, axis=0
            )
            left_ids = 2 * np.arange(len(partitions))
            self._highs[left_ids, axes] = np.minimum(
                self._highs[left_ids, axes], thresholds
            )
            self._lows[left_ids + 1, axes] = np.maximum(
                self._lows[left_ids + 1, axes], thresholds
            )
            right_masks = [
                part[:, axis] > threshold
                for part, axis, threshold in zip(partitions, axes, thresholds)
            ]
            partitions = [
                part[mask]
                for part, is_right in zip(partitions, right_masks)
                for mask in (~is_right, is_right)
            ]

    def holding(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell containing each point."""
        cell_ids = np.zeros(len(points), np.int64)
        rows = np.arange(len(points))
        for axes, thresholds in self._levels:
            cell_ids = 2 * cell_ids + (
                points[rows, axes[cell_ids]] > thresholds[cell_ids]
            )
        return cell_ids

    def around(self, centre: np.ndarray, squared_radius: float) -> np.ndarray:
        """Return the IDs of the cells that intersect the given ball."""
        return np.flatnonzero(
            squared_norms(np.clip(centre, self._lows, self._highs) - centre)
            <= squared_radius
        )


def _find_median_split(points: np.ndarray) -> tuple[int, float]:
    if not len(points):
        return 0, 0.0
    axis = np.ptp(points, axis=0).argmax()
    return axis, np.median(points[:, axis])


class KdTree:
    """A kd-tree that splits points at the median of their widest axis into small leaves with bounding boxes."""

    def __init__(self, points: np.ndarray) -> None:
        leaves, stack = [], [np.arange(len(points))]
        while stack:
            rows = stack.pop()
            if len(rows) <= _LEAF_POINTS:
                leaves.append(rows)
            else:
                axis = np.ptp(points[rows], axis=0).argmax()
                mid = len(rows) // 2
                stack += np.split(rows[np.argpartition(points[rows, axis], mid)], [mid])
        self._rows = np.concatenate(leaves)
        self._sizes = np.array([len(leaf) for leaf in leaves])
        self._points, self._starts = (
            points[self._rows],
            lengths_to_offsets(self._sizes)[:-1],
        )
        self._lows = np.minimum.reduceat(self._points, self._starts)
        self._highs = np.maximum.reduceat(self._points, self._starts)

    def outward(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and their squared distances from ``query``, nearest first, in growing batches.

        Leaves are visited in order of bounding-box distance. A point is yielded once no unvisited leaf can be nearer.
        """
        box_distances = squared_norms(np.clip(query, self._lows, self._highs) - query)
        leaf_order = np.argsort(box_distances)
        candidates = np.empty(0, np.int64)
        distances = np.empty(0)
        num_visited = 0
        batch_size = _LEAF_POINTS
        while num_visited < len(leaf_order):
            next_leaves = leaf_order[num_visited : 4 * num_visited + 1]
            num_visited = 4 * num_visited + 1
            points = ranges(self._starts[next_leaves], self._sizes[next_leaves])
            candidates = np.concatenate([candidates, points])
            distances = np.concatenate(
                [distances, squared_norms(self._points.take(points, axis=0) - query)]
            )
            is_deferred = distances > (
                box_distances[leaf_order[num_visited]]
                if num_visited < len(leaf_order)
                else np.inf
            )
            ready = np.flatnonzero(~is_deferred)
            ready = ready[np.argsort(distances[ready])]
            while len(ready):
                yield self._rows[candidates[ready[:batch_size]]], distances[
                    ready[:batch_size]
                ]
                ready = ready[batch_size:]
                batch_size = min(2 * batch_size, 1024)
            candidates = candidates[is_deferred]
            distances = distances[is_deferred]


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
