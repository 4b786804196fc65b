"""Queries that evaluate model quality and detection performance."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strayflow import layout
from strayflow.functions import verdicts
from strayflow.functions.clock import MINUTE
from strayflow.operators.ranking import ranking_auc
from strayflow.operators.scoring import (
    classify,
    judge_lines,
    deduplicate_messages,
    score_lines_per_model,
    score_vectors,
)
from strayflow.plans.inputs import Inputs
from strayflow.reports import clusters, drift, evaluation
from strayflow.storage.scratch import materialize

# Limits row size, since each message holds one score per release in a pass.
RELEASES_PER_PASS = 128


def detection_rate_by_label(
    spark: SparkSession, data_dir: str, multiplier: float = 0.0
) -> DataFrame:
    """Classify the capture files with the deployed model and report the detection rate for each attack type."""
    inputs = Inputs(spark, data_dir)
    lines_df = inputs.read("record_lines")
    model = inputs.deployed_model()
    return evaluation.rates_by_label(
        judge_lines(lines_df, "line", model, multiplier, fields=[layout.LABEL])
    )


def distance_ranking_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-independent ROC AUC per protocol, using distance to rank attacks above normal traffic."""
    inputs = Inputs(spark, data_dir)
    scored_df = inputs.scored_history(inputs.centers(), labelled_only=True)
    auc_df = ranking_auc(scored_df, ["protocol_type"], "distance", verdicts.is_attack())
    return auc_df.withColumnsRenamed({"positives": "attacks", "negatives": "normals"})


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, multiplier: float = 2.0
) -> DataFrame:
    """Backtest on historical data, classifying each day with thresholds computed from prior days only."""
    inputs = Inputs(spark, data_dir)
    return evaluation.daily_backtest(
        inputs.scored_history(inputs.centers()), multiplier
    )


def compare_model_versions(
    spark: SparkSession, data_dir: str, multipliers: Sequence[float] = (0, 2)
) -> DataFrame:
    """Score the same traffic with every committed release and compare model fit and verdicts across releases."""
    report_df = _evaluate_releases(
        Inputs(spark, data_dir),
        partial(evaluation.compare_models, multipliers=multipliers),
    )
    # Deduplicate releases on page boundaries: they appear twice, the second time without change metrics.
    keys = report_df.columns[:2]
    metric_cols = report_df.columns[2:]
    return report_df.groupBy(keys).agg(
        *(F.max(name).alias(name) for name in metric_cols)
    )


def release_cluster_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each cluster to the one that receives its traffic in the next release, since cluster IDs are not stable."""
    return _evaluate_releases(Inputs(spark, data_dir), drift.cluster_succession)


def attack_episode_detection(
    spark: SparkSession,
    data_dir: str,
    multiplier: float = 2.0,
    slot: timedelta = 10 * MINUTE,
    surge: float = 4.0,
) -> DataFrame:
    """Find episodes where a labelled attack spikes above its baseline rate, and report detection status and latency."""
    inputs = Inputs(spark, data_dir)
    captured_us = F.unix_micros("captured_at")
    duration_us = (
        inputs.read("connection_history")
        .agg(F.max(captured_us) - F.min(captured_us))
        .first()[0]
        or 0
    )
    attacks_df = inputs.history_vectors().filter(verdicts.is_attack())
    classified_df = classify(
        score_vectors(attacks_df, inputs.deployed_model()), multiplier
    )
    return evaluation.attack_episodes(
        classified_df, timedelta(microseconds=duration_us), slot, surge
    )


def perturbation_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cluster assignments and verdicts that change under the maximum downward or upward perturbation."""
    inputs = Inputs(spark, data_dir)
    return evaluation.measure_sensitivity(
        inputs.read("connection_history"), inputs.deployed_model()
    )


def cluster_label_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's label purity on labelled historical traffic."""
    inputs = Inputs(spark, data_dir)
    return clusters.label_purity(
        inputs.scored_history(inputs.centers(), labelled_only=True)
    )


def cluster_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping clusters by comparing each connection's nearest and second-nearest centers."""
    inputs = Inputs(spark, data_dir)
    return clusters.separation(inputs.history_vectors(), inputs.centers())


def feature_distance_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature on historical data and report its contribution to the unscaled distance."""
    inputs = Inputs(spark, data_dir)
    model = inputs.centers()
    return clusters.feature_contributions(inputs.scored_history(model), model)


def _evaluate_releases(
    inputs: Inputs, report_fn: Callable[[DataFrame, list[int]], DataFrame]
) -> DataFrame:
    """Score messages with each page of consecutive releases, apply ``report_fn`` per page, and union the results."""
    reports = []
    for models in inputs.releases().successions(RELEASES_PER_PASS):
        if reports:
            reports[-1] = materialize(reports[-1], "releases")
        scored_df = score_lines_per_model(
            inputs.read("traffic_messages"), "payload", list(models.values())
        )
        reports.append(report_fn(deduplicate_messages(scored_df), list(models)))
    return reduce(DataFrame.union, reports)
