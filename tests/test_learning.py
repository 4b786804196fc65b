"""Tests for trained models: metrics against brute force, cost against k-means++, and held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strayflow.operators import bounded, seeding
from strayflow.operators.group_models import GroupModels
from strayflow.operators.kmeans import learn_model
from strayflow.operators.scoring import classify, distinct_anomalies
from strayflow.plans.detection.queries import (
    per_channel_detection,
    scaled_feature_detector,
)
from strayflow.plans.inputs import Inputs
from strayflow.plans.training import queries as training
from strayflow.plans.triage.queries import group_anomalies
from tests.builders import make_dataframe, points, collect_sorted_rows


def collect_feature_matrix(vectors_df):
    return np.array(vectors_df.select("features").toArrow()["features"].to_pylist())


def assign(matrix, centers):
    distances = np.array(
        [np.linalg.norm(matrix - center, axis=1) for center in centers]
    )
    return distances.argmin(axis=0), distances.min(axis=0)


def seeding_cost(matrix, k):
    """Return the median cost of standard k-means++ initialization."""
    costs = []
    for rng in map(np.random.default_rng, range(7)):
        squared_distances = ((matrix - rng.choice(matrix)) ** 2).sum(axis=1)
        for _ in range(k - 1):
            if squared_distances.any():
                center = rng.choice(
                    matrix, p=squared_distances / squared_distances.sum()
                )
                squared_distances = np.minimum(
                    squared_distances, ((matrix - center) ** 2).sum(axis=1)
                )
        costs.append(squared_distances.sum())
    return np.median(costs)


@pytest.fixture(scope="module")
def data(data_root):
    return str(data_root / "sf0.01")


def test_cluster_count_sweep(spark, data):
    matrix = collect_feature_matrix(Inputs(spark, data).training_vectors())
    sweep = collect_sorted_rows(training.cluster_count_sweep(spark, data))
    assert [k for k, *_ in sweep] == [10, 25, 50, 100]
    for k, count, centers, cost, mean_distance in sweep:
        _, distances = assign(matrix, centers)
        assert (count, cost, mean_distance) == pytest.approx(
            (len(matrix), (distances**2).sum(), distances.mean())
        )
        assert len(centers) <= k and cost <= seeding_cost(matrix, k)


@pytest.fixture(scope="module")
def channels(spark, awkward_data):
    """Return historical feature vectors grouped by protocol and service."""
    history_df = (
        Inputs(spark, awkward_data)
        .history_vectors()
        .select("protocol_type", "service", "features")
    )
    vectors_by_channel = {}
    for *channel, features in collect_sorted_rows(history_df.dropna()):
        vectors_by_channel.setdefault(tuple(channel), []).append(features)
    return vectors_by_channel


@pytest.fixture(scope="module")
def models(spark, awkward_data):
    return collect_sorted_rows(training.per_channel_models(spark, awkward_data))


def test_live_messages_are_classified_by_their_channel_model(
    spark, awkward_data, channels, models
):
    inputs = Inputs(spark, awkward_data)
    features_by_id = dict(
        collect_sorted_rows(
            inputs.scored_messages(inputs.centers(), ["features"]),
            "message_id",
            "features",
        )
    )
    classified_rows = collect_sorted_rows(per_channel_detection(spark, awkward_data))
    assert [row[0] for row in classified_rows] == list(features_by_id)
    for (
        message_id,
        protocol_type,
        service,
        distance,
        threshold,
        verdict,
    ) in classified_rows:
        if not (
            centers := [row[3] for row in models if row[:2] == (protocol_type, service)]
        ):
            assert (distance, threshold, verdict) == (None, None, "normal")
            continue
        assignments, distances = assign(
            np.array([features_by_id[message_id], *channels[protocol_type, service]]),
            centers,
        )
        cluster_distances = distances[1:][assignments[1:] == assignments[0]]
        assert (distance, threshold) == pytest.approx(
            (distances[0], cluster_distances.mean() + 2 * cluster_distances.std()),
            abs=1e-6,
        )
        assert verdict == ("anomalous" if distance > threshold + 1e-5 else "normal")


def test_per_channel_models(channels, models):
    assert {row[:2] for row in models} == set(channels)

    for channel, matrix in channels.items():
        cluster_ids, centers, record_counts, costs = zip(
            *(row[2:] for row in models if row[:2] == channel)
        )
        assignments, distances = assign(np.array(matrix), centers)
        assert (
            list(cluster_ids) == list(range(len(cluster_ids))) and len(cluster_ids) <= 4
        )
        assert list(record_counts) == np.bincount(assignments).tolist()
        assert costs == pytest.approx(
            np.bincount(assignments, distances**2), rel=1e-9, abs=1e-5
        )
        assert sum(costs) <= 1e-5 + seeding_cost(np.array(matrix), 4)


def test_anomaly_clustering(spark, data):
    inputs = Inputs(spark, data)
    anomalies_df = distinct_anomalies(
        classify(inputs.scored_messages(inputs.deployed_model(), ["features"]), 2)
    )
    ids, features = zip(*collect_sorted_rows(anomalies_df, "message_id", "features"))
    matrix = np.sign(features) * np.log1p(np.abs(features))
    grouped_ids, groups = map(
        np.array,
        zip(
            *collect_sorted_rows(group_anomalies(spark, data), "message_id", "group_no")
        ),
    )
    assert tuple(grouped_ids) == ids and set(groups) == set(range(12))
    cost = sum(
        matrix[groups == group].var(axis=0).sum() * (groups == group).sum()
        for group in range(12)
    )
    assert cost <= seeding_cost(matrix, 12)


def test_scaled_detector_accuracy_on_held_out_files(spark, data):
    classified_df = scaled_feature_detector(spark, data).dropna(subset="label")
    anomaly_rate = F.avg((F.col("verdict") == "anomalous").cast("int"))
    rates = dict(
        collect_sorted_rows(
            classified_df.groupBy(F.col("label") != "normal.").agg(anomaly_rate)
        )
    )
    assert rates[False] <= 0.05 and rates[True] >= 0.85


@pytest.fixture
def cramped(monkeypatch):
    """Lower the limits so small inputs hit the large-data code paths: buffer flushes, tree merges and a salted join."""
    monkeypatch.setattr(seeding, "_TASK_BUFFER_POINTS", 1)
    monkeypatch.setattr(seeding, "_SUMMARIES_PER_MERGE", 2)
    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", 1)


def test_tree_merge_preserves_synthetic_clusters_and_single_outlier(spark, cramped):
    rng = np.random.default_rng(8)
    true_centers = [[0, 0], [100, 0], [0, 100]]
    matrix = np.vstack(
        [*(rng.normal(center, 1, (800, 2)) for center in true_centers), [[1e5, 1e5]]]
    )
    model = learn_model(points(spark, matrix, partitions=7), 2, k=4, seed=1)
    assert sorted(model.weights) == [1, 800, 800, 800]
    assert sorted(model.centers.round().tolist()) == sorted([*true_centers, [1e5, 1e5]])


def test_group_models_handle_skewed_keys(spark, cramped):
    rng = np.random.default_rng(9)
    hot_key_rows = [("hot", [i % 2 * 50 + rng.normal()]) for i in range(2000)]
    small_group_rows = [(f"g{n}", [float(n)]) for n in range(40)]
    rows = [
        (row_id, *row)
        for row_id, row in enumerate([*hot_key_rows, *small_group_rows, (None, [1.0])])
    ]
    vectors_df = make_dataframe(
        spark, "row_id bigint, key string, features array<double>", rows
    ).repartition(5)
    fitted_models = GroupModels.learn(vectors_df, ["key"], 1, k=2, seed=1)
    cluster_rows = collect_sorted_rows(
        fitted_models.describe(fitted_models.score(vectors_df, "row_id"))
    )
    hot_clusters = [
        (round(center[0]), count)
        for key, _, center, count, _ in cluster_rows
        if key == "hot"
    ]
    assert sorted(hot_clusters) == [(0, 1000), (50, 1000)]
    assert [row for row in cluster_rows if row[0] != "hot"] == sorted(
        (f"g{n}", 0, [n], 1, 0) for n in range(40)
    )
