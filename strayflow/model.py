"""The cluster model and the per-cluster aggregates used to update it.

Spark reduces the records to one entry per cluster, so model state does not grow with the input size.
Models are immutable; each update returns a new instance.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

from strayflow.kernels import geometry
from strayflow.kernels.arrays import ieee_arithmetic

# The model is sent to every task, so cap the total number of values in its centers (32 MB).
MAX_MODEL_VALUES = 4_000_000

# A cluster is dying when its weight falls below this fraction of the largest weight. The largest
# cluster is then split in two, with the new centers at this relative offset on either side of the original.
DYING_CLUSTER_WEIGHT_RATIO = 1e-8
SPLIT_OFFSET = 1e-14

# Distances and distance differences below this tolerance are treated as rounding error.
NOISE_FLOOR = 1e-5


@dataclass(frozen=True)
class Decay:
    """Exponential decay: existing weights are multiplied by ``factor`` per batch, or per ``vectors`` vectors."""

    factor: float
    vectors: float | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.factor <= 1:
            raise ValueError(
                f"a decay factor must lie between 0 and 1, not {self.factor}"
            )
        if self.vectors is not None and self.vectors <= 0:
            raise ValueError(
                f"a decay needs a positive number of vectors, not {self.vectors}"
            )

    @classmethod
    def half_life(cls, vectors: float) -> Decay:
        """Create a decay that halves existing weights every ``vectors`` vectors, regardless of batch boundaries."""
        return cls(0.5, vectors)

    def discount(self, batch_size: float) -> float:
        """Return the fraction of the existing weight retained after a batch of the given size."""
        return (
            self.factor
            if self.vectors is None
            else self.factor ** (batch_size / self.vectors)
        )


@dataclass(frozen=True, eq=False)
class Scaling:
    """Per-feature offset and scale that map raw features into the model's feature space."""

    offset: np.ndarray
    scale: np.ndarray

    @ieee_arithmetic
    def apply(self, points: np.ndarray) -> np.ndarray:
        return (points - self.offset) / self.scale


@dataclass(frozen=True, eq=False)
class DistanceStats:
    """Weighted count, mean and population standard deviation of each cluster's distances; NaN where unknown."""

    count: np.ndarray
    mean: np.ndarray
    stddev: np.ndarray

    @classmethod
    def unknown(cls, size: int) -> DistanceStats:
        return cls(np.zeros(size), np.full(size, np.nan), np.full(size, np.nan))

    @classmethod
    @ieee_arithmetic
    def of(
        cls,
        cluster_indices: np.ndarray,
        distances: np.ndarray,
        size: int,
        counts: ArrayLike = 1,
        stddevs: ArrayLike = 0,
    ) -> DistanceStats:
        """Compute statistics of ``distances`` grouped by ``cluster_indices``.

        For pre-aggregated input, each distance is the mean of a group described by ``counts`` and ``stddevs``.
        """
        weights = np.full(len(cluster_indices), counts, np.float64)
        count = np.bincount(cluster_indices, weights, size).astype(np.float64)

        def weighted_mean(values: np.ndarray) -> np.ndarray:
            return np.bincount(cluster_indices, weights * values, size) / count

        approx_mean = weighted_mean(distances)
        mean = approx_mean + np.nan_to_num(
            weighted_mean(distances - approx_mean[cluster_indices])
        )
        return cls(
            count,
            mean,
            np.sqrt(
                weighted_mean(
                    (distances - mean[cluster_indices]) ** 2 + np.square(stddevs)
                )
            ),
        )

    @ieee_arithmetic
    def merge(self, newer: DistanceStats, discount: float = 1.0) -> DistanceStats:
        """Merge with newer statistics after multiplying the existing counts by ``discount``.

        Uses the pairwise update of Chan, Golub and LeVeque (1983). A sum-of-squares variance would suffer
        catastrophic cancellation on flood traffic, where distances are large and nearly identical.
        """
        if discount == 0:
            return newer
        decayed_count = discount * self.count
        count = decayed_count + newer.count
        old_fraction = decayed_count / count
        new_fraction = newer.count / count
        delta = newer.mean - self.mean
        variance = (
            old_fraction * self.stddev**2
            + new_fraction * newer.stddev**2
            + old_fraction * new_fraction * delta**2
        )
        empty_masks = [newer.count == 0, decayed_count == 0]
        return DistanceStats(
            count,
            np.select(
                empty_masks, [self.mean, newer.mean], self.mean + new_fraction * delta
            ),
            np.select(empty_masks, [self.stddev, newer.stddev], np.sqrt(variance)),
        )

    @ieee_arithmetic
    def thresholds(self, multiplier: float) -> np.ndarray:
        return self.mean + multiplier * self.stddev

    @property
    @ieee_arithmetic
    def overall_mean(self) -> float:
        """The mean distance across all clusters."""
        return float(np.nansum(self.count * self.mean) / self.count.sum())

    @property
    @ieee_arithmetic
    def cost(self) -> float:
        """The sum of squared distances across all clusters."""
        return float(
            np.nansum(self.count * (self.mean**2 + np.nan_to_num(self.stddev) ** 2))
        )


@dataclass(frozen=True, eq=False)
class ClusterAggregates:
    """Per-cluster aggregates for a set of vectors scored by a model.

    ``distances`` covers all vectors in each cluster, and ``anomalies`` counts those above its threshold.
    ``sums`` is the sum of the ``accepted`` vectors (all vectors, unless anomalies were excluded). ``newcomers``
    counts the vectors that the previous model, if provided, assigned to a different cluster.
    """

    distances: DistanceStats
    anomalies: np.ndarray
    accepted: np.ndarray
    sums: np.ndarray
    newcomers: np.ndarray

    @classmethod
    def zero(cls, model: ClusterModel) -> ClusterAggregates:
        zeros = np.zeros(model.size, np.int64)
        return cls(
            DistanceStats.unknown(model.size),
            zeros,
            zeros,
            np.zeros_like(model.centers),
            zeros,
        )

    @property
    def records(self) -> np.ndarray:
        return self.distances.count.astype(np.int64)

    @ieee_arithmetic
    def __add__(self, other: ClusterAggregates) -> ClusterAggregates:
        return ClusterAggregates(
            self.distances.merge(other.distances),
            self.anomalies + other.anomalies,
            self.accepted + other.accepted,
            self.sums + other.sums,
            self.newcomers + other.newcomers,
        )


class Split(NamedTuple):
    """Indices of the highest-weight cluster to split and of the dying cluster replaced by one of its halves."""

    donor: int
    revived: int


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """Cluster centers, weights and distance statistics, sorted by ascending cluster id."""

    cluster_ids: np.ndarray
    centers: np.ndarray
    weights: np.ndarray
    stats: DistanceStats
    scaling: Scaling | None = None

    def __post_init__(self) -> None:
        if self.centers.ndim != 2 or not len(self.centers) == len(
            self.cluster_ids
        ) == len(self.weights):
            raise ValueError("a model needs one centre and one weight per cluster id")
        if (self.cluster_ids[1:] <= self.cluster_ids[:-1]).any():
            raise ValueError("cluster ids must be distinct and ascending")
        if self.centers.size > MAX_MODEL_VALUES:
            raise ValueError(f"a model may hold at most {MAX_MODEL_VALUES:,} numbers")

    @classmethod
    def of(cls, centers: ArrayLike, weights: ArrayLike = 0.0) -> ClusterModel:
        """Create a model from ``centers``, with sequential cluster ids starting at 0 and no statistics."""
        centers = np.asarray(centers, np.float64)
        size = len(centers)
        return cls(
            np.arange(size),
            centers,
            np.full(size, weights, np.float64),
            DistanceStats.unknown(size),
        )

    @classmethod
    def empty(cls, dimensions: int) -> ClusterModel:
        return cls.of(np.empty((0, dimensions)))

    @classmethod
    def random(
        cls, k: int, dimensions: int, seed: int, weight: float = 0.0
    ) -> ClusterModel:
        """Initialize a model with ``k`` equally weighted centers sampled from the standard normal distribution."""
        if k < 1 or dimensions < 1:
            raise ValueError("a model needs at least one centre and one dimension")
        return cls.of(
            np.random.default_rng(seed).standard_normal((k, dimensions)), weight
        )

    @property
    def size(self) -> int:
        return len(self.cluster_ids)

    @property
    def dimensions(self) -> int:
        return self.centers.shape[1]

    def project(self, points: np.ndarray) -> np.ndarray:
        """Apply the model's feature scaling, if any, to raw points."""
        return points if self.scaling is None else self.scaling.apply(points)

    def nearest(
        self, points: np.ndarray, excluded: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of and distance to each raw point's nearest center. Ties go to the lowest cluster id."""
        return geometry.nearest(self.project(points), self.centers, excluded)

    def with_stats(self, stats: DistanceStats) -> ClusterModel:
        return replace(self, stats=stats)

    def measured(self, aggregates: ClusterAggregates) -> ClusterModel:
        """Return a model with the same centers, and with weights and statistics taken from ``aggregates``."""
        return replace(
            self, weights=aggregates.distances.count, stats=aggregates.distances
        )

    @ieee_arithmetic
    def absorb(self, aggregates: ClusterAggregates, discount: float) -> ClusterModel:
        """Apply one mini-batch k-means update: decay the weights, then move each center toward its assigned vectors."""
        decayed_weights = discount * self.weights[:, None]
        batch_counts = aggregates.accepted[:, None]
        sums = (
            aggregates.sums
            if self.scaling is None
            else batch_counts * self.project(aggregates.sums / batch_counts)
        )
        centers = (decayed_weights * self.centers + sums) / (
            decayed_weights + batch_counts
        )
        # Skip non-finite updates so an overflowed sum cannot corrupt the center for all later batches.
        update_mask = (batch_counts > 0) & np.isfinite(centers).all(
            axis=1, keepdims=True
        )
        return replace(
            self,
            centers=np.where(update_mask, centers, self.centers),
            weights=(decayed_weights + batch_counts).ravel(),
        )

    def due_split(self) -> Split | None:
        """Return the split that reinitializes the lowest-weight cluster, or None if no cluster is dying."""
        if (
            self.size == 0
            or self.weights.min() >= DYING_CLUSTER_WEIGHT_RATIO * self.weights.max()
        ):
            return None
        return Split(
            donor=int(self.weights.argmax()), revived=int(self.weights.argmin())
        )

    def split(self, split: Split | None) -> ClusterModel:
        """Replace both clusters with halves of the donor that share the pair's weight and the donor's statistics."""
        if split is None:
            return self
        pair = list(split)
        source_indices = np.arange(self.size)
        source_indices[split.revived] = split.donor
        model = replace(self._take(source_indices), cluster_ids=self.cluster_ids)
        model.centers[pair] += np.outer(
            [1, -1], SPLIT_OFFSET * np.abs(self.centers[split.donor]).clip(min=1)
        )
        model.weights[pair] = self.weights[pair].mean()
        model.stats.count[pair] /= 2
        return model

    def split_roles(self, split: Split | None) -> list[str | None]:
        """Return each cluster's role in the split: ``"donor"``, ``"revived"`` or None."""
        roles = (
            {} if split is None else {split.donor: "donor", split.revived: "revived"}
        )
        return [roles.get(index) for index in range(self.size)]

    def without_light_clusters(self, min_share: float = 0.0) -> ClusterModel:
        """Keep clusters with the maximum weight or more than ``min_share`` of the total, renumbered in order."""
        keep_mask = (self.weights > min_share * self.weights.sum()) | (
            self.weights == self.weights.max(initial=0)
        )
        return self._take(np.flatnonzero(keep_mask))

    def _take(self, indices: np.ndarray) -> ClusterModel:
        stats = DistanceStats(
            self.stats.count[indices],
            self.stats.mean[indices],
            self.stats.stddev[indices],
        )
        return ClusterModel(
            np.arange(len(indices)),
            self.centers[indices],
            self.weights[indices],
            stats,
            self.scaling,
        )
