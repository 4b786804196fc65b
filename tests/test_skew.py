"""Tests that skew-handling operators match their reference results."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strayflow.functions import verdicts
from strayflow.functions.clock import HOUR, window_start
from strayflow.operators import bounded
from strayflow.operators.bounded import collect_bounded, lookup_join
from strayflow.operators.parsing import parse_records
from strayflow.operators.ranking import ranking_auc, upper_quantiles
from strayflow.operators.timelines import longest_gaps
from strayflow.plans.detection.queries import assign_clusters
from strayflow.plans.inputs import Inputs
from strayflow.plans.monitoring.queries import subscription_digest
from strayflow.plans.thresholds.queries import approx_quantile_thresholds
from strayflow.plans.traffic.queries import (
    approx_distinct_patterns,
    approx_frequent_patterns,
)
from strayflow.plans.triage.queries import sampled_anomaly_rate
from strayflow.reports.anomalies import estimate_anomaly_rates
from strayflow.reports.feed import distinct_patterns, frequent_patterns
from strayflow.sources import models
from strayflow.streaming.redeliveries import deduplicate_within_batches
from tests.builders import (
    at,
    duration_model,
    make_dataframe,
    message,
    messages,
    collect_sorted_rows,
)
from tests.compare import assert_matches_sql


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles keep multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_auc_across_range_partitions_matches_pairwise_auc(spark, many_partitions):
    rng = np.random.default_rng(1)
    rows = [
        (
            "hot" if n % 5 else None,
            float(rng.integers(80) + 10 * (n % 3 == 0)),
            n % 3 == 0,
        )
        for n in range(900)
    ]
    scored_df = make_dataframe(
        spark,
        "key string, score double, attack boolean",
        [*rows, ("lonely", 1.0, True)],
    )
    actual = {
        key: metrics
        for key, *metrics in collect_sorted_rows(
            ranking_auc(scored_df, ["key"], "score", F.col("attack"))
        )
    }
    assert actual.pop("lonely") == [1, 0, None]
    for key in ("hot", None):
        attack_scores, normal_scores = (
            [score for k, score, is_attack in rows if (k, is_attack) == (key, label)]
            for label in (True, False)
        )
        pairwise_wins = (
            np.sign(np.subtract.outer(attack_scores, normal_scores)) + 1
        ) / 2
        assert actual[key] == pytest.approx(
            [len(attack_scores), len(normal_scores), pairwise_wins.mean()]
        )


def test_quantiles_across_range_partitions_are_exact(spark, many_partitions):
    scores = np.concatenate(
        [np.random.default_rng(2).integers(-200, 200, 1000), np.full(500, 150)]
    ).astype(float)
    rates_per_mille = [0, 1, 50, 300, 500, 999, 1000]
    quantiles_df = upper_quantiles(
        make_dataframe(spark, "score double", scores[:, None].tolist()),
        "score",
        rates_per_mille,
    )
    thresholds = [
        min(s for s in scores if (scores > s).sum() <= len(scores) * rate // 1000)
        for rate in rates_per_mille
    ]
    assert collect_sorted_rows(quantiles_df) == [
        (rate, 1500, threshold, (scores > threshold).sum())
        for rate, threshold in zip(rates_per_mille, thresholds)
    ]


def test_approx_quantiles_are_observed_distances_within_rank_tolerance(
    spark, data_root
):
    inputs = Inputs(spark, data_root / "sf0.1")
    distances = {}
    for cluster_id, distance in collect_sorted_rows(
        inputs.scored_history(inputs.centers()), "cluster_id", "distance"
    ):
        distances.setdefault(cluster_id, []).append(distance)
    estimates = collect_sorted_rows(
        approx_quantile_thresholds(spark, str(data_root / "sf0.1"))
    )
    assert [row[:2] for row in estimates] == [
        (cluster_id, len(cluster_distances))
        for cluster_id, cluster_distances in distances.items()
    ]
    for cluster_id, cluster_size, *values in estimates:
        for quantile, value in zip((0.5, 0.95, 0.99), values, strict=True):
            ranks = np.flatnonzero(np.equal(distances[cluster_id], value)) + 1
            assert (
                np.abs(ranks - quantile * cluster_size).min()
                <= 0.001 * cluster_size + 1
            )


def test_longest_gaps_within_and_across_time_buckets(spark):
    minutes_by_key = {
        "between": [0, 0.1, 7, 7.2],
        "within": [0, 0.4, 0.5, 0.6],
        "same": [3, 3],
        None: [9],
    }
    events_df = make_dataframe(
        spark,
        "key string, time timestamp",
        [(key, at(m)) for key, minutes in minutes_by_key.items() for m in minutes],
    )
    assert collect_sorted_rows(longest_gaps(events_df, ["key"], "time")) == [
        (None, 1, None),
        ("between", 4, 414_000_000),
        ("same", 2, 0),
        ("within", 4, 24_000_000),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", ["MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"])
def test_lookup_over_broadcast_limit_uses_salted_join(spark, monkeypatch, how, limit):
    skewed_df = spark.range(300).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 10, 9)) AS key"
    )
    lookup_df = make_dataframe(
        spark,
        "key bigint, name string",
        [(0, "hot"), (0, "twice"), (1, "one"), (None, "null")],
    )
    monkeypatch.setattr(bounded, limit, 2)
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], how, "id")
    assert "_salt" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_lookup_size_check_does_not_collect_wide_rows(spark, monkeypatch):
    input_df = spark.range(9).selectExpr("id", "id % 3 AS key")
    collected_tables = []
    lookup_df = spark.range(3).selectExpr(
        "id AS key", "repeat('x', int(id) * 1000000) AS name"
    )
    to_arrow = type(lookup_df).toArrow
    monkeypatch.setattr(
        type(lookup_df),
        "toArrow",
        lambda df: collected_tables.append(to_arrow(df)) or collected_tables[-1],
    )
    joined_df = lookup_join(input_df, lookup_df, ["key"], "inner", "id")
    assert 0 < sum(table.nbytes for table in collected_tables) < 1000
    assert set(collect_sorted_rows(joined_df.selectExpr("key", "length(name)"))) == {
        (0, 0),
        (1, 1_000_000),
        (2, 2_000_000),
    }


def test_wildcard_subscriptions_match_without_broadcast(
    spark, monkeypatch, awkward_data
):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", 2)
    assert_matches_sql(spark, subscription_digest, awkward_data)


def test_centers_over_model_size_limit_are_searched_in_chunks(
    spark, monkeypatch, awkward_data
):
    monkeypatch.setattr(models, "MAX_MODEL_VALUES", 38 * 30)
    assert_matches_sql(spark, assign_clusters, awkward_data)


def test_hot_key_duplicates_are_reduced_before_shuffle(spark):
    skewed_df = spark.range(60_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, -1, id) AS message_id"
    )
    counts = Counter(
        deduplicate_within_batches(skewed_df).toArrow()["message_id"].to_pylist()
    )
    assert 1 <= counts.pop(-1) <= 6
    assert len(counts) == sum(counts.values()) == 40_000


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert collect_bounded(spark.range(5), 5, "rows").num_rows == 5
    with pytest.raises(ValueError, match="at most 4 rows"):
        collect_bounded(spark.range(5), 4, "rows")


@pytest.fixture(scope="module")
def feed(spark, data_root):
    """Return a large feed's data directory and each record's channel, hour and features."""
    data_dir = str(data_root / "sf0.1")
    messages_df = Inputs(spark, data_dir).read("traffic_messages")
    records_df = parse_records(
        messages_df, "payload", ["protocol_type", "service", "features"]
    )
    table = records_df.select(
        verdicts.channel(), window_start("received_at", HOUR), "features"
    ).toArrow()
    return data_dir, [
        (channel, hour, tuple(features))
        for channel, hour, features in zip(*table.to_pydict().values())
    ]


def test_approx_distinct_patterns_are_close_to_exact_counts(spark, feed):
    data_dir, records = feed
    features_by_key = {}
    for channel, hour, features in records:
        for key in ((channel, hour), (channel, None)):
            features_by_key.setdefault(key, []).append(features)
    estimates = collect_sorted_rows(approx_distinct_patterns(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(vectors) for key, vectors in features_by_key.items()
    }
    for channel, hour, _, pattern_count in estimates:
        assert pattern_count == pytest.approx(
            len(set(features_by_key[channel, hour])), rel=0.03, abs=1
        )


def test_approx_frequent_patterns_are_within_error_bounds(spark, feed):
    data_dir, records = feed
    exact_counts = Counter((channel, features) for channel, _, features in records)
    estimates = collect_sorted_rows(approx_frequent_patterns(spark, data_dir))
    approx_counts = {
        (channel, tuple(features)): count for channel, features, count in estimates
    }
    heavy_hitters = {
        pattern
        for pattern, count in exact_counts.items()
        if count >= 0.003 * len(records)
    }
    assert heavy_hitters and heavy_hitters <= set(approx_counts)
    for pattern, count in approx_counts.items():
        assert (
            0.0025 * len(records)
            <= count
            <= exact_counts[pattern]
            <= count + 0.0005 * len(records)
        )


def test_patterns_compare_features_numerically(spark):
    messages_df = messages(
        spark,
        message(1, hot="215"),
        message(2, hot="2.15e2", urgent="-0", flag="REJ", label="x."),
    )
    records_df = parse_records(
        messages_df, "payload", ["protocol_type", "service", "features"]
    )
    assert collect_sorted_rows(
        distinct_patterns(records_df), "records", "patterns"
    ) == [(2, 1), (2, 1)]
    assert collect_sorted_rows(frequent_patterns(records_df), "records") == [(2,)]


def test_sampled_anomaly_rates_are_close_to_exact_rates(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    exact_counts = collect_sorted_rows(
        Inputs(spark, data_dir)
        .judged_messages(0)
        .groupBy("topic")
        .agg(*verdicts.verdict_counts())
    )
    estimates = collect_sorted_rows(sampled_anomaly_rate(spark, data_dir))
    assert estimates == collect_sorted_rows(sampled_anomaly_rate(spark, data_dir))
    for (topic, record_count, anomaly_count), estimate in zip(
        exact_counts, estimates, strict=True
    ):
        assert estimate[:2] == (topic, record_count)
        assert estimate[2] == pytest.approx(
            record_count / 10, abs=5 * (0.09 * record_count) ** 0.5
        )
        assert estimate[3] == pytest.approx(
            anomaly_count / record_count, abs=2.5 / estimate[2] ** 0.5
        )


def test_duplicate_messages_are_sampled_independently(spark, tmp_path):
    pq.write_table(
        messages(spark, *[message(1, duration=9)] * 2000).toArrow(),
        tmp_path / "copies.parquet",
    )
    duplicates_df = spark.read.parquet(str(tmp_path))
    [(_, record_count, sample_size, rate)] = collect_sorted_rows(
        estimate_anomaly_rates(duplicates_df, duration_model(), 0.1, 1)
    )
    assert (record_count, rate) == (2000, 1) and 130 < sample_size < 270
