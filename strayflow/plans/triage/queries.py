"""Queries that count, rank, explain and group anomalies in live traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strayflow.functions import verdicts
from strayflow.model import NOISE_FLOOR, ClusterModel
from strayflow.operators.scoring import (
    classify,
    distinct_anomalies,
    judge_lines,
    deduplicate_messages,
)
from strayflow.plans.inputs import SEED, Inputs
from strayflow.reports import anomalies
from strayflow.reports.clusters import label_purity, predict_labels

_MULTIPLIER = 2.0


def channel_anomaly_counts(
    spark: SparkSession, data_dir: str, multiplier: float = _MULTIPLIER
) -> DataFrame:
    """Count anomalous live connections per channel, using thresholds computed from history."""
    inputs = Inputs(spark, data_dir)
    model = inputs.model_measured_on_history()
    classified = judge_lines(
        inputs.read("traffic_messages"), "payload", model, multiplier, NOISE_FLOOR
    )
    return classified.groupBy(verdicts.channel()).agg(
        *verdicts.verdict_counts(unjudged=True)
    )


def sampled_anomaly_rate(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Estimate each topic's anomaly rate by scoring a random sample of its traffic."""
    inputs = Inputs(spark, data_dir)
    return anomalies.estimate_anomaly_rates(
        inputs.read("traffic_messages"), inputs.deployed_model(), fraction, seed
    )


def top_anomalies_per_channel(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each channel's most severe anomalies for analyst triage."""
    classified = Inputs(spark, data_dir).judged_messages(_MULTIPLIER)
    return anomalies.worst_per_channel(distinct_anomalies(classified), count)


def explain_anomalies(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the features that contribute most to each anomaly's distance from its cluster centre."""
    inputs = Inputs(spark, data_dir)
    model = inputs.deployed_model()
    return anomalies.top_deviating_features(
        _anomalies_with_features(inputs, model), model, count
    )


def group_anomalies(
    spark: SparkSession, data_dir: str, families: int = 12, seed: int = SEED
) -> DataFrame:
    """Cluster live anomalies so that analysts can review event types instead of individual alerts."""
    inputs = Inputs(spark, data_dir)
    return anomalies.cluster_anomalies(
        _anomalies_with_features(inputs, inputs.deployed_model()), families, seed
    )


def label_live_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each live connection's label from the most frequent historical label in its cluster."""
    inputs = Inputs(spark, data_dir)
    model = inputs.centers()
    purity = label_purity(inputs.scored_history(model, labelled_only=True))
    return predict_labels(
        deduplicate_messages(inputs.scored_messages(model)), purity, "message_id"
    )


def _anomalies_with_features(inputs: Inputs, model: ClusterModel) -> DataFrame:
    return distinct_anomalies(
        classify(inputs.scored_messages(model, ["features"]), _MULTIPLIER)
    )
