"""End-to-end query tests on small tables with hand-computed expected results. All traffic is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from strayflow.operators import group_models
from strayflow.plans.catalog import all_queries
from strayflow.storage.tables import read_table
from tests.awkward import connection_row, write_empty_folder
from tests.builders import (
    at,
    dense_vector_line,
    message,
    record,
    collect_sorted_rows,
    vector,
)

QUERIES = all_queries()


@pytest.fixture
def folder(data_root, tmp_path):
    """Write a data directory. By default, centers are at durations 0 and 100, with thresholds near 5."""

    def write_tables(**tables) -> str:
        write_empty_folder(data_root / "sf0.001", tmp_path)
        default_tables = {
            "cluster_centers": [(0, vector(0), 3.0), (1, vector(100), 1.0)],
            "cluster_stats_lines": [(0, "0,5,1"), (1, "1,5,0")],
        }
        for name, rows in (default_tables | tables).items():
            schema = pq.read_schema(tmp_path / f"{name}.parquet")
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row, strict=True)) for row in rows], schema
            )
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables


def connections_with_durations(*durations) -> list[tuple]:
    return [
        connection_row(i, duration=duration) for i, duration in enumerate(durations)
    ]


def test_audit_reports_delivery_with_only_malformed_lines(spark, folder):
    lines = [
        (0, 1, "a", dense_vector_line(2)),
        (1, 1, "a", dense_vector_line(10)),
        (2, 1, "a", "[1]"),
        (3, 2, "b", "1,2"),
        (4, 2, "b", None),
    ]
    assert collect_sorted_rows(
        QUERIES["training_delivery_audit"](spark, folder(training_lines=lines))
    ) == [
        (1, 2, 1, 1, 6, 1, 0.25),
        (2, 0, 2, 0, None, 0, 1),
    ]


def test_trimming_excludes_outlier_from_center(spark, folder):
    data_dir = folder(connection_history=connections_with_durations(*[2] * 20, 44))
    trimmed_df = QUERIES["trimmed_kmeans"](spark, data_dir)
    assert collect_sorted_rows(
        trimmed_df, "cluster_id", F.get("center", 0), "kept", "trimmed"
    ) == [(0, 2, 20, 1), (1, 100, 0, 0)]


def test_clipping_excludes_outlier_from_statistics(spark, folder):
    clipped_df = QUERIES["clipped_distance_stats"](
        spark, folder(connection_history=connections_with_durations(*[1, 3] * 10, 44))
    )
    assert collect_sorted_rows(
        clipped_df, "cluster_id", "mean_distance", "stddev_distance"
    ) == [pytest.approx((0, 2, 1))]


def test_backtest_classifies_each_day_using_prior_days(spark, folder):
    history = connections_with_durations(1, 3) + [
        connection_row(connection_id, 200, duration=duration, label=label)
        for connection_id, duration, label in [
            (2, 4, "probe."),
            (3, 5, "probe."),
            (4, 6, "normal."),
        ]
    ]
    backtest_df = QUERIES["walk_forward_backtest"](
        spark, folder(connection_history=history)
    )
    assert collect_sorted_rows(backtest_df) == [
        (at(-1260), 2, 2, 0, 0, 0, 0),
        (at(180), 3, 0, 2, 2, 1, 1),
    ]


def test_tuning_selects_smallest_multiplier_with_fewest_errors(spark, folder):
    history = [
        *connections_with_durations(6, 7, 30),
        connection_row(3, duration=9, label="probe."),
    ]
    tuned_df = QUERIES["tune_cluster_multipliers"](
        spark, folder(connection_history=history)
    )
    assert collect_sorted_rows(tuned_df) == [(0, 4, 2, 7, 0, 1)]


def test_feature_drift_deduplicates_redeliveries(spark, folder):
    live_messages = [message(1, duration=2), *[message(2, duration=10)] * 9]
    data_dir = folder(
        connection_history=connections_with_durations(0, 4),
        traffic_messages=live_messages,
    )
    drift_df = QUERIES["live_feature_drift"](spark, data_dir).filter(
        "feature = 'duration'"
    )
    assert collect_sorted_rows(
        drift_df, "records", "live_mean", "history_mean", "shift"
    ) == [(2, 6, 2, 2)]


def test_successor_cluster_is_matched_by_traffic_overlap_not_id(spark, folder):
    data_dir = folder(
        traffic_messages=[
            message(i, duration=duration) for i, duration in enumerate([0, 1, 2, 30])
        ],
        model_versions=[(1, 0, at(0)), (2, 0, at(1))],
        model_clusters=[
            (*key, vector(x), 1.0, 1.0, 1.0)
            for *key, x in [(1, 0, 0), (2, 0, 30), (2, 7, 1)]
        ],
    )
    assert collect_sorted_rows(
        QUERIES["release_cluster_succession"](spark, data_dir)
    ) == [(1, 0, 2, 4, 7, 0.75, 2)]


@pytest.mark.parametrize("shipped_values", [4_000_000, 0])
def test_messages_are_classified_against_their_channel_history(
    spark, folder, shipped_values, monkeypatch
):
    monkeypatch.setattr(group_models, "MAX_MODEL_VALUES", shipped_values)
    history = connections_with_durations(0, 4) + [
        connection_row(i, duration=50 + i, service="dns") for i in (8, 12)
    ]
    live_messages = [
        message(i, duration=60, service=service)
        for i, service in enumerate(["http", "dns", "new"])
    ]
    classified_df = QUERIES["per_channel_detection"](
        spark, folder(connection_history=history, traffic_messages=live_messages), k=1
    )
    assert collect_sorted_rows(
        classified_df, "message_id", "distance", "threshold", "verdict"
    ) == [
        (0, 58, 2, "anomalous"),
        (1, 0, 2, "normal"),
        (2, None, None, "normal"),
    ]


@pytest.mark.parametrize("density", [1, 10])
def test_attack_episodes_are_detected_regardless_of_background_density(
    spark, folder, density
):
    minutes = [step * 5 / density for step in range(288 * density)]
    history = [
        connection_row(i, minute, label="flood.") for i, minute in enumerate(minutes)
    ]
    for start in (300, 900):
        for step in range(100 * density):
            minute = start + step / (5 * density)
            history.append(
                connection_row(
                    len(history), minute, label="flood.", duration=40 * (minute >= 903)
                )
            )
    episodes_df = QUERIES["attack_episode_detection"](
        spark, folder(connection_history=history)
    )
    assert collect_sorted_rows(episodes_df, "first_at", "records", "delay_us") == [
        (at(300), 104 * density, None),
        (at(900), 104 * density, 180_000_000),
    ]


def test_rare_normal_service_gets_own_center_without_min_cluster_size(spark, folder):
    rare_fields = {"duration": 900, "service": "backup"}
    history = connections_with_durations(*range(10)) * 40 + [
        connection_row(99, **rare_fields)
    ]
    data_dir = folder(
        connection_history=history,
        record_lines=[(0, "file", record("normal.", **rare_fields))],
    )
    for min_size, verdict in [(0.1, "anomalous"), (0, "normal")]:
        classified_df = QUERIES["scaled_feature_detector"](
            spark, data_dir, k=2, min_size=min_size
        )
        assert collect_sorted_rows(classified_df, "verdict") == [(verdict,)]


def test_classify_stored_records_is_idempotent(spark, folder, tmp_path):
    data_dir = folder(record_lines=[(0, "file", record()), (1, "file", record())])
    output_path = str(tmp_path / "verdicts")
    for _ in range(2):
        assert (
            QUERIES["classify_stored_records"](
                spark, data_dir, output=output_path
            ).count()
            == 2
        )
        assert read_table(spark, output_path).count() == 2
    with pytest.raises(AnalysisException):
        spark.read.parquet(output_path)


def test_sampling_is_independent_of_input_partitioning(spark, folder, tmp_path):
    data_dir = folder(
        traffic_messages=[message(i % 900, duration=i % 11) for i in range(3000)]
    )
    table_path = tmp_path / "traffic_messages.parquet"
    pq.write_table(pq.read_table(table_path), table_path, row_group_size=300)
    expected = collect_sorted_rows(QUERIES["sampled_anomaly_rate"](spark, data_dir))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    try:
        assert (
            collect_sorted_rows(QUERIES["sampled_anomaly_rate"](spark, data_dir))
            == expected
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
