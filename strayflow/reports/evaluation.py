"""Evaluate a detector against labels, over time, across releases and under input perturbations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strayflow import layout
from strayflow.functions import verdicts
from strayflow.functions.clock import DAY, window_start
from strayflow.kernels.arrays import to_matrix
from strayflow.model import NOISE_FLOOR, ClusterModel
from strayflow.operators.augment import shifted_features
from strayflow.operators.bounded import create_local_df
from strayflow.operators.features import with_features
from strayflow.operators.scoring import classify, with_statistics
from strayflow.operators.statistics import distance_statistics, prior_period_statistics
from strayflow.operators.timelines import time_span_aggregates, with_burst_start
from strayflow.storage.scratch import materialize

_DIRECTIONS = {"lowered": -1, "lifted": 1}
_SENSITIVITY_COUNT_COLUMNS = ("records", "moved", "raised", "cleared")


def rates_by_label(classified: DataFrame) -> DataFrame:
    """Return the total, anomalous and unclassified record counts and ``anomaly_rate`` per label, including null."""
    counts = classified.groupBy(layout.LABEL).agg(
        *verdicts.verdict_counts(unjudged=True)
    )
    return counts.withColumn("anomaly_rate", F.col("anomalies") / F.col("records"))


def confusion_counts_by_cluster(scored: DataFrame, multiplier: float) -> DataFrame:
    """Count labelled rows, false positives and false negatives per cluster and model (index ``place`` in ``scores``)."""
    exploded = scored.dropna(subset=layout.LABEL).select(
        layout.LABEL, F.posexplode("scores").alias("place", "score")
    )
    classified = classify(
        exploded.select(layout.LABEL, "place", "score.*"), multiplier, NOISE_FLOOR
    )
    is_anomalous = verdicts.is_anomalous()
    is_attack = verdicts.is_attack()
    return classified.groupBy("place", "cluster_id").agg(
        F.count("*").alias("records"),
        F.count_if(is_anomalous & ~is_attack).alias("false_alarms"),
        F.count_if(is_attack & ~is_anomalous).alias("missed"),
    )


def daily_backtest(scored: DataFrame, multiplier: float) -> DataFrame:
    """Classify each UTC day of scored history using thresholds from prior days only, and count the outcomes.

    All days are classified together by joining the rows to one small table of per-day threshold statistics.
    """
    day_start = window_start("captured_at", DAY).alias("day_start")
    records = scored.dropna(subset="captured_at").select(
        "record_id", day_start, "cluster_id", "distance", layout.LABEL
    )
    records = materialize(records, "backtest")
    join_keys = ["cluster_id", "day_start"]
    prior_stats = prior_period_statistics(
        distance_statistics(records, join_keys), "day_start"
    )
    classified = classify(
        with_statistics(records, prior_stats, join_keys, "record_id"),
        multiplier,
        NOISE_FLOOR,
    )
    is_anomalous = verdicts.is_anomalous()
    is_attack = verdicts.is_attack()
    return classified.groupBy("day_start").agg(
        F.count("*").alias("records"),
        F.count_if(verdicts.lacks_threshold()).alias("unjudged"),
        F.count_if(is_anomalous).alias("anomalies"),
        F.count_if(is_attack).alias("attacks"),
        F.count_if(is_anomalous & is_attack).alias("caught"),
        F.count_if(is_anomalous & ~is_attack).alias("false_alarms"),
    )


def attack_episodes(
    classified: DataFrame,
    history_duration: timedelta,
    window_size: timedelta,
    z_threshold: float,
) -> DataFrame:
    """Return one row per attack episode in classified history spanning ``history_duration``.

    The baseline for a label and channel is its mean connection count per window. An episode is a run of windows more
    than ``z_threshold`` Poisson standard deviations above it, with gaps of at most ``window_size`` between connections.
    ``caught`` counts the episode's anomalous connections, and ``delay_us`` is the time from its start to the first of
    them, or null if the episode was not detected.
    """
    group_keys = [layout.LABEL, *layout.ROUTING_FIELDS]
    attacks = classified.filter(verdicts.is_attack()).dropna(subset="captured_at")
    window_stats = attacks.groupBy(
        *group_keys, window_start("captured_at", window_size)
    ).agg(
        *time_span_aggregates("captured_at"),
        *verdicts.verdict_counts(),
        F.min(F.when(verdicts.is_anomalous(), F.col("captured_at"))).alias(
            "noticed_at"
        ),
    )
    baseline = F.sum("records").over(Window.partitionBy(*group_keys)) / (
        history_duration // window_size + 1
    )
    burst_windows = window_stats.withColumn(
        "limit", baseline + z_threshold * F.sqrt(baseline)
    ).filter("records > limit")
    episodes = with_burst_start(burst_windows, group_keys, window_size).groupBy(
        *group_keys, "burst_start"
    )
    return episodes.agg(
        F.max("last_at").alias("last_at"),
        F.sum("records").alias("records"),
        F.sum("anomalies").alias("caught"),
        (F.unix_micros(F.min("noticed_at")) - F.unix_micros("burst_start")).alias(
            "delay_us"
        ),
    ).withColumnRenamed("burst_start", "first_at")


def compare_models(
    scored: DataFrame, versions: Sequence[int], multipliers: Sequence[float]
) -> DataFrame:
    """Aggregate metrics per version and multiplier, for rows with ``scores`` from each of the ascending ``versions``.

    ``raised`` counts messages that are anomalous under this version but not the previous one, and
    ``cleared`` counts the reverse; both are null for the first version.
    """
    exploded_multipliers = F.explode(F.lit(list(multipliers)))

    def is_anomalous(score: Column) -> Column:
        return verdicts.exceeds_threshold(
            score.distance,
            score.mean_distance + score.stddev_distance * F.col("multiplier"),
        )

    is_flagged = is_anomalous(F.col("score"))
    was_flagged = is_anomalous(F.get("scores", F.col("place") - 1))
    metrics = (
        scored.select("scores", F.posexplode("scores").alias("place", "score"))
        .withColumn("multiplier", exploded_multipliers)
        .groupBy("place", "multiplier")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("score.mean_distance").isNull()).alias("unjudged"),
            F.count_if(is_flagged).alias("anomalies"),
            F.avg("score.distance").alias("avg_distance"),
            F.count_if(is_flagged & ~was_flagged).alias("raised"),
            F.count_if(was_flagged & ~is_flagged).alias("cleared"),
        )
    )
    versions_df = create_local_df(
        scored.sparkSession,
        "place int, model_version bigint",
        [range(len(versions)), versions],
    )
    change_columns = (
        F.when(F.col("place") > 0, F.col(name)).alias(name)
        for name in ("raised", "cleared")
    )
    return (
        versions_df.withColumn("multiplier", exploded_multipliers)
        .join(metrics, ["place", "multiplier"], "left")
        .fillna(0, ["records", "unjudged", "anomalies", "raised", "cleared"])
        .select(
            "model_version",
            "multiplier",
            "records",
            "unjudged",
            "anomalies",
            "avg_distance",
            *change_columns,
        )
    )


def measure_sensitivity(
    history: DataFrame, model: ClusterModel, multiplier: float = 0.0
) -> DataFrame:
    """Perturb every connection down and up by the maximum amount, and count the prediction changes per cluster.

    ``moved`` counts copies that change cluster, ``raised`` those that become anomalous, and ``cleared`` those that
    become normal. A connection and its two perturbed copies are classified in the same row to avoid a join.
    """
    thresholds = model.stats.thresholds(multiplier)

    def classify_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        cluster_indices, distances = model.nearest(to_matrix(vectors, model.dimensions))
        return cluster_indices, distances > thresholds[cluster_indices]

    def count_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old_clusters, was_flagged = classify_vectors(batch["features"])
            for name, direction in _DIRECTIONS.items():
                new_clusters, is_flagged = classify_vectors(batch[name])
                masks = [
                    slice(None),
                    new_clusters != old_clusters,
                    is_flagged & ~was_flagged,
                    was_flagged & ~is_flagged,
                ]
                counts = [
                    np.bincount(old_clusters[mask], minlength=model.size)
                    for mask in masks
                ]
                keys = [np.full(model.size, direction, np.int32), model.cluster_ids]
                yield pa.record_batch(
                    [*keys, *counts],
                    ["direction", "cluster_id", *_SENSITIVITY_COUNT_COLUMNS],
                ).filter(counts[0] > 0)

    vectors = with_features(history).filter(F.lit(model.size > 0))
    perturbed_columns = (
        shifted_features(vectors, direction).alias(name)
        for name, direction in _DIRECTIONS.items()
    )
    schema = f"direction int, cluster_id bigint, {', '.join(f'{name} bigint' for name in _SENSITIVITY_COUNT_COLUMNS)}"
    partial_counts = vectors.select("features", *perturbed_columns).mapInArrow(
        count_changes, schema
    )
    return partial_counts.groupBy("direction", "cluster_id").agg(
        *(F.sum(name).alias(name) for name in _SENSITIVITY_COUNT_COLUMNS)
    )
