"""Tests for model updates, checked against hand-computed values and MLlib's streaming k-means."""

from dataclasses import replace

import numpy as np
import pytest

from strayflow import model as model_module
from strayflow.model import ClusterModel, Decay, DistanceStats, Split
from strayflow.operators import totals as totals_module
from strayflow.operators.totals import cluster_totals
from tests.builders import points

TWO_CENTERS = ClusterModel.of([[0, 0], [10, 0]], 2.0)


def make_distance_stats(*distances):
    return DistanceStats.of(
        np.zeros(len(distances), int), np.array(distances, float), 1
    )


def test_split_halves_heaviest_cluster_and_propagates_its_statistics():
    stats = DistanceStats(
        np.array([0.0, 6, 0]),
        np.array([np.nan, 3, np.nan]),
        np.array([np.nan, 1, np.nan]),
    )
    model = ClusterModel.of([[9, 9], [2, 0], [50, 0]], [0, 6, 0]).with_stats(stats)
    assert model.due_split() == Split(donor=1, revived=0)

    split_model = model.split(model.due_split())
    assert split_model.centers.tolist() == [
        [2 - 2e-14, -1e-14],
        [2 + 2e-14, 1e-14],
        [50, 0],
    ]
    assert split_model.weights.tolist() == split_model.stats.count.tolist() == [3, 3, 0]
    assert split_model.stats.thresholds(2)[:2].tolist() == [5, 5]
    assert model.weights.tolist() == model.stats.count.tolist() == [0, 6, 0]


def test_zero_weight_model_needs_no_split():
    assert ClusterModel.random(3, 2, seed=1).due_split() is None


def test_random_centers_are_deterministic_per_seed():
    model = ClusterModel.random(100, 38, seed=1)
    assert (model.centers == ClusterModel.random(100, 38, seed=1).centers).all()
    assert (model.centers != ClusterModel.random(100, 38, seed=2).centers).all()
    assert (model.centers.mean(), model.centers.std()) == pytest.approx(
        (0, 1), abs=0.06
    )


def test_merged_statistics_match_pooled_statistics():
    merged = make_distance_stats(2, 4, 4, 4).merge(make_distance_stats(5, 5, 7, 9))
    assert (merged.count[0], merged.mean[0], merged.thresholds(2)[0]) == pytest.approx(
        (8, 5, 9)
    )


def test_merge_decays_older_statistics():
    decayed = make_distance_stats(1, 1, 3, 3).merge(
        make_distance_stats(8), discount=0.5
    )
    expected = make_distance_stats(1, 3, 8)
    for stat_name in ("count", "mean", "stddev"):
        assert getattr(decayed, stat_name) == pytest.approx(
            getattr(expected, stat_name)
        )
    assert make_distance_stats(4).merge(make_distance_stats(), discount=0.5).mean == [4]
    assert np.isnan(
        make_distance_stats(4).merge(make_distance_stats(), discount=0).mean
    )


def test_identical_large_distances_have_zero_stddev():
    stats = make_distance_stats(*[1e12 + 0.1] * 1001).merge(
        make_distance_stats(*[1e12 + 0.1] * 77)
    )
    assert (stats.mean[0], stats.stddev[0]) == (1e12 + 0.1, 0)


@pytest.mark.parametrize(
    "unmerged_values", [0, 1_000_000], ids=["merged by a shuffle", "collected"]
)
def test_cluster_totals_match_brute_force(spark, monkeypatch, unmerged_values):
    monkeypatch.setattr(totals_module, "MAX_UNMERGED_VALUES", unmerged_values)
    matrix = np.random.default_rng(6).normal(5, 4, (400, 2))
    model, prev_model = (ClusterModel.of([[0, 0], [x, 0], [500, 0]]) for x in (10, 16))
    distances, prev_distances = (
        np.linalg.norm(matrix[:, None] - m.centers, axis=2) for m in (model, prev_model)
    )
    totals = cluster_totals(
        points(spark, matrix, partitions=7),
        model,
        limits=np.array([6, 7, 0]),
        earlier=prev_model,
    )

    for cluster, threshold in enumerate([6, 7]):
        in_cluster = distances.argmin(axis=1) == cluster
        cluster_distances = distances[in_cluster, cluster]
        assert totals.records[cluster] == in_cluster.sum()
        assert totals.distances.mean[cluster] == pytest.approx(cluster_distances.mean())
        assert totals.distances.stddev[cluster] == pytest.approx(
            cluster_distances.std()
        )
        assert totals.anomalies[cluster] == (cluster_distances > threshold).sum()
        assert totals.sums[cluster] == pytest.approx(
            matrix[in_cluster][cluster_distances <= threshold].sum(axis=0)
        )
        assert (
            totals.newcomers[cluster]
            == (prev_distances.argmin(axis=1)[in_cluster] != cluster).sum()
        )
    assert totals.records[2] == 0


def test_invalid_model_parameters_are_rejected(monkeypatch):
    with pytest.raises(ValueError, match="distinct"):
        replace(TWO_CENTERS, cluster_ids=np.array([1, 1]))
    with pytest.raises(ValueError, match="between 0 and 1"):
        Decay(1.5)
    monkeypatch.setattr(model_module, "MAX_MODEL_VALUES", 5)
    with pytest.raises(ValueError, match="at most"):
        ClusterModel.random(3, 2, seed=1)
