"""Tune threshold multipliers using labelled data or an alert budget."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strayflow import layout
from strayflow.functions import verdicts
from strayflow.model import NOISE_FLOOR
from strayflow.operators.ranking import upper_quantiles


def compare_multipliers(scored: DataFrame, multipliers: Sequence[float]) -> DataFrame:
    """Return confusion matrix counts, precision and recall on labelled rows for each multiplier."""
    trials = scored.agg(_confusion_counts_by_multiplier(multipliers)).select(
        F.inline("trials")
    )
    return trials.select(
        "*",
        F.try_divide("caught", F.col("caught") + F.col("false_alarms")).alias(
            "alert_precision"
        ),
        F.try_divide("caught", F.col("caught") + F.col("missed")).alias("recall"),
    )


def best_multipliers(scored: DataFrame, multipliers: Sequence[float]) -> DataFrame:
    """Select the smallest multiplier that minimizes errors for each cluster with statistics and labelled rows."""
    cluster_trials = (
        scored.dropna(subset=["mean_distance", layout.LABEL])
        .groupBy("cluster_id", "mean_distance", "stddev_distance")
        .agg(
            F.count("*").alias("records"), _confusion_counts_by_multiplier(multipliers)
        )
    )
    keyed_by_errors = F.transform(
        "trials",
        lambda trial: F.struct(trial.missed + trial.false_alarms, trial.alias("trial")),
    )
    return cluster_trials.withColumn(
        "best", F.array_min(keyed_by_errors)["trial"]
    ).select(
        "cluster_id",
        "records",
        "best.multiplier",
        verdicts.threshold(F.col("best.multiplier")).alias("threshold"),
        "best.missed",
        "best.false_alarms",
    )


def multipliers_for_budgets(
    scored: DataFrame, budgets_per_mille: Sequence[int]
) -> DataFrame:
    """Return the smallest multiplier that keeps the alert rate within each budget, using exact quantiles.

    Only records whose cluster has a standard deviation of at least ``NOISE_FLOOR`` are used; ``scored`` counts them.
    """
    z_score = (F.col("distance") - F.col("mean_distance")) / F.col("stddev_distance")
    z_scores = scored.filter(F.col("stddev_distance") >= NOISE_FLOOR).select(
        z_score.alias("multiplier")
    )
    return upper_quantiles(z_scores, "multiplier", budgets_per_mille).toDF(
        "budget_per_mille", "scored", "multiplier", "alerts"
    )


def _confusion_counts_by_multiplier(multipliers: Sequence[float]) -> Column:
    """Build an aggregate expression for every multiplier's confusion counts, in one pass and without exploding rows."""
    is_attack = verdicts.is_attack()
    attack_count = F.count_if(is_attack)
    normal_count = F.count_if(~is_attack)

    def build_confusion_struct(multiplier: float) -> Column:
        is_flagged = verdicts.exceeds_threshold(
            F.col("distance"), verdicts.threshold(multiplier)
        )
        true_positives = F.count_if(is_attack & is_flagged)
        false_positives = F.count_if(~is_attack & is_flagged)
        return F.struct(
            F.lit(float(multiplier)).alias("multiplier"),
            true_positives.alias("caught"),
            (attack_count - true_positives).alias("missed"),
            false_positives.alias("false_alarms"),
            (normal_count - false_positives).alias("passed"),
        )

    return F.array(*map(build_confusion_struct, multipliers)).alias("trials")
