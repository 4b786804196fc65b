"""Batch k-means. Each iteration is one pass over the cached vectors; the query plan does not grow across iterations."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import DataFrame

from strayflow.kernels.arrays import to_matrix
from strayflow.model import NOISE_FLOOR, ClusterModel, ClusterAggregates, Scaling
from strayflow.operators.bounded import collect_bounded
from strayflow.operators.partitions import cached, spread
from strayflow.operators.seeding import seed_models
from strayflow.operators.totals import cluster_totals


class Iteration(NamedTuple):
    """Metrics for one iteration: the cost and the counts of non-empty clusters and reassigned vectors."""

    cost: float
    used_clusters: int
    moved: int | None


def refit(vectors: DataFrame, model: ClusterModel, iterations: int) -> ClusterModel:
    """Move each centre to the mean of its vectors ``iterations`` times, then compute weights and statistics.

    Centres of empty clusters are left unchanged.
    """
    with _cache_features(vectors) as cached_df:
        return _refit_cached(cached_df, model, iterations)


def refit_until_converged(
    vectors: DataFrame,
    model: ClusterModel,
    min_improvement: float = 0.01,
    max_iterations: int = 20,
) -> tuple[ClusterModel, list[Iteration]]:
    """Run ``refit`` until an iteration's relative cost reduction is at most ``min_improvement``."""
    history: list[Iteration] = []
    previous_model = None
    with _cache_features(vectors) as cached_df:
        while len(history) < max_iterations:
            aggregates = cluster_totals(cached_df, model, earlier=previous_model)
            if not aggregates.records.any():
                return model, history
            num_reassigned = (
                None if previous_model is None else int(aggregates.newcomers.sum())
            )
            history.append(
                Iteration(
                    aggregates.distances.cost,
                    int((aggregates.records > 0).sum()),
                    num_reassigned,
                )
            )
            previous_model, model = model, model.absorb(aggregates, discount=0)
            if (
                len(history) > 1
                and history[-1].cost >= (1 - min_improvement) * history[-2].cost
            ):
                break
        return model.measured(cluster_totals(cached_df, model)), history


def refit_trimmed(
    vectors: DataFrame, model: ClusterModel, iterations: int, multiplier: float
) -> tuple[ClusterModel, ClusterAggregates]:
    """Like ``refit``, but exclude each iteration's anomalies so that outliers do not affect the centres.

    Also returns the last iteration's aggregates: ``accepted`` vectors were kept and ``anomalies`` were trimmed.
    """
    if iterations < 1:
        raise ValueError("trimming needs at least one iteration")
    with _cache_features(vectors) as cached_df:
        for _ in range(iterations):
            thresholds = (
                cluster_totals(cached_df, model).distances.thresholds(multiplier)
                + NOISE_FLOOR
            )
            aggregates = cluster_totals(cached_df, model, thresholds)
            model = model.absorb(aggregates, discount=0)
    return model, aggregates


def learn_model(
    vectors: DataFrame,
    dimensions: int,
    k: int,
    seed: int,
    iterations: int = 2,
    scaling: Scaling | None = None,
    min_share: float = 0.0,
) -> ClusterModel:
    """Train a model with at most ``k`` clusters from scratch: initialize centres in one pass, then ``refit``.

    Initial centres that represent at most ``min_share`` of the vectors are dropped. In a model of normal traffic,
    this stops a few mislabelled attacks from forming a cluster that would make all similar attacks look normal.
    """
    with _cache_features(vectors) as cached_df:
        [model] = seed_models(cached_df, dimensions, [k], seed, scaling)
        return _refit_cached(
            cached_df, model.without_light_clusters(min_share), iterations
        ).without_light_clusters()


def sweep_model_sizes(
    vectors: DataFrame, dimensions: int, k_values: Sequence[int], seed: int
) -> list[ClusterModel]:
    """Initialize a model for each ``k`` in ``k_values`` in one pass, then compute its statistics on all vectors."""
    with _cache_features(vectors) as df:
        return [
            model.measured(cluster_totals(df, model))
            for model in seed_models(df, dimensions, k_values, seed)
        ]


def init_model_from_first_vectors(
    vectors: DataFrame, order_by: str, dimensions: int, k: int
) -> ClusterModel:
    """Initialize centres from the ``features`` of the first ``k`` rows by ``order_by``. Needs no random seed."""
    first_rows = collect_bounded(
        vectors.select(order_by, "features").orderBy(order_by).limit(k), k, "centres"
    )
    return ClusterModel.of(
        to_matrix(first_rows.sort_by(order_by)["features"].combine_chunks(), dimensions)
    )


def _cache_features(vectors: DataFrame) -> AbstractContextManager[DataFrame]:
    return cached(spread(vectors.select("features")))


def _refit_cached(
    cached_df: DataFrame, model: ClusterModel, iterations: int
) -> ClusterModel:
    aggregates = cluster_totals(cached_df, model)
    for _ in range(iterations):
        if aggregates.distances.cost == 0:
            break
        model = model.absorb(aggregates, discount=0)
        aggregates = cluster_totals(cached_df, model)
    return model.measured(aggregates)
