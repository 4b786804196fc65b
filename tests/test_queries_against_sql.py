"""Compare every query that can be expressed in SQL with its brute-force reference SQL."""

import pytest

from strayflow.plans.catalog import all_queries
from strayflow.plans.expected import expected_sql
from tests.awkward import FIXED_TABLES, write_empty_folder
from tests.compare import assert_matches_sql
from tests.crowded import write_skewed_folder

QUERIES = all_queries()


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if expected_sql(query)]
)
def test_query_matches_reference_sql(spark, awkward_data, name):
    assert_matches_sql(spark, QUERIES[name], awkward_data)


@pytest.mark.parametrize(
    "name", ["channel_anomaly_counts", "stream_anomaly_bursts", "producer_feed_health"]
)
def test_query_matches_reference_sql_on_denser_traffic(spark, data_root, name):
    assert_matches_sql(spark, QUERIES[name], data_root / "sf0.01")


@pytest.mark.parametrize(
    "name",
    [
        "calibrate_alert_budget",
        "cluster_label_purity",
        "cluster_separation",
        "cluster_traffic_profiles",
        "distance_ranking_auc",
        "explain_anomalies",
        "kmeans_update",
        "stream_anomaly_bursts",
        "stream_channel_status",
        "subscription_digest",
        "top_anomalies_per_channel",
        "tune_cluster_multipliers",
    ],
)
def test_query_tie_breaking_matches_reference_sql(spark, data_root, tmp_path, name):
    data_dir = write_skewed_folder(data_root / "sf0.001", tmp_path, seed=1, clusters=5)
    assert_matches_sql(spark, QUERIES[name], data_dir)


@pytest.mark.parametrize(
    "name, rows",
    [
        ("calibrate_alert_budget", 0),
        ("cluster_count_sweep", 0),
        ("compact_verdict_archive", 0),
        ("compare_model_versions", 8),
        ("embedding_outliers", 0),
        ("feature_distance_shares", 0),
        ("kmeans_until_stable", 0),
        ("multiplier_sweep", 7),
        ("per_channel_models", 0),
        ("resample_records", 0),
    ],
)
def test_query_row_count_without_traffic(spark, data_root, tmp_path, name, rows):
    data_dir = write_empty_folder(data_root / "sf0.001", tmp_path)
    assert QUERIES[name](spark, str(data_dir)).count() == rows


@pytest.mark.parametrize(
    "name", ["assign_clusters", "cluster_separation", "compare_model_versions"]
)
def test_query_returns_no_rows_without_model(spark, data_root, tmp_path, name):
    data_dir = write_empty_folder(data_root / "sf0.001", tmp_path, emptied=FIXED_TABLES)
    assert QUERIES[name](spark, str(data_dir)).isEmpty()
