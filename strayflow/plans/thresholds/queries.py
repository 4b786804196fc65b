"""Queries that compute, refresh, audit and tune per-cluster thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strayflow.functions import verdicts
from strayflow.functions.numeric import zero_below_floor
from strayflow.jobs.models import load_statistics, refresh_statistics
from strayflow.operators import statistics
from strayflow.operators.scoring import classify, deduplicate_messages
from strayflow.plans.inputs import Inputs, create_output_folder
from strayflow.reports import tuning
from strayflow.reports.clusters import threshold_coverage
from strayflow.storage.statistics_file import publish_statistics

CANDIDATE_MULTIPLIERS = (0.0, 0.5, 1.0, 2.0, 3.0, 4.0, 6.0)

_STATISTICS_COLUMNS = ("mean_distance", "stddev_distance")


def cluster_thresholds(
    spark: SparkSession,
    data_dir: str,
    multipliers: Sequence[float] = (0, 2),
    strict: bool = False,
) -> DataFrame:
    """Compute one threshold per cluster and multiplier from the statistics file, and report invalid lines."""
    lines_df = Inputs(spark, data_dir).read("cluster_stats_lines")
    stats_df = load_statistics(
        lines_df, create_output_folder(spark, "statistics-problems"), strict
    )
    thresholds_df = statistics.thresholds(stats_df, multipliers)
    return thresholds_df.select(
        "cluster_id", "multiplier", *_STATISTICS_COLUMNS, "threshold", "line_count"
    )


def cluster_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-cluster distance statistics on historical data, for use in deriving thresholds."""
    inputs = Inputs(spark, data_dir)
    stats_df = statistics.distance_statistics(inputs.scored_history(inputs.centers()))
    return stats_df.withColumns(zero_below_floor(*_STATISTICS_COLUMNS, "max_distance"))


def clipped_distance_stats(
    spark: SparkSession, data_dir: str, multiplier: float = 3.0, iterations: int = 5
) -> DataFrame:
    """Compute tighter thresholds by sigma-clipping the outliers that inflate a cluster's standard deviation."""
    inputs = Inputs(spark, data_dir)
    model = inputs.centers()
    return (
        statistics.clipped_statistics(
            inputs.scored_history(model), model, multiplier, iterations
        )
        .withColumn("threshold", verdicts.threshold(multiplier))
        .withColumns(zero_below_floor(*_STATISTICS_COLUMNS, "threshold"))
        .select(
            "cluster_id",
            "records",
            "kept",
            *_STATISTICS_COLUMNS,
            "threshold",
            "active_rounds",
        )
    )


def approx_quantile_thresholds(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate each cluster's distance percentiles, for use as thresholds that are robust to extreme outliers."""
    inputs = Inputs(spark, data_dir)
    return statistics.distance_quantiles(
        inputs.scored_history(inputs.centers()), percents
    )


def refresh_stored_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance statistics on live traffic and upsert them into a copy of the deployed statistics file."""
    inputs = Inputs(spark, data_dir)
    stats_dir = create_output_folder(spark, "statistics")
    publish_statistics(inputs.statistics(), stats_dir)
    refreshed_df = refresh_statistics(
        deduplicate_messages(inputs.scored_messages(inputs.centers())), stats_dir
    )
    return refreshed_df.withColumns(
        zero_below_floor(*_STATISTICS_COLUMNS, where=refreshed_df["action"] != "kept")
    )


def threshold_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coverage gaps: traffic without a threshold, unused centers, and orphaned or stale statistics."""
    inputs = Inputs(spark, data_dir)
    model = inputs.deployed_model()
    return threshold_coverage(
        classify(inputs.scored_messages(model), multiplier=0),
        model,
        inputs.statistics(),
    )


def multiplier_sweep(
    spark: SparkSession,
    data_dir: str,
    multipliers: Sequence[float] = CANDIDATE_MULTIPLIERS,
) -> DataFrame:
    """Compare threshold multipliers by true and false positives on labelled historical data."""
    inputs = Inputs(spark, data_dir)
    scored_df = inputs.scored_history(inputs.deployed_model(), labelled_only=True)
    return tuning.compare_multipliers(scored_df, multipliers)


def tune_cluster_multipliers(
    spark: SparkSession,
    data_dir: str,
    multipliers: Sequence[float] = CANDIDATE_MULTIPLIERS,
) -> DataFrame:
    """Select the multiplier for each cluster that minimizes misclassifications on labelled historical data."""
    inputs = Inputs(spark, data_dir)
    scored_df = inputs.scored_history(inputs.deployed_model(), labelled_only=True)
    return tuning.best_multipliers(scored_df, multipliers)


def calibrate_alert_budget(
    spark: SparkSession, data_dir: str, budgets_per_mille: Sequence[int] = (1, 10, 50)
) -> DataFrame:
    """Find the smallest multiplier that keeps the live alert rate within each budget. No labels are required."""
    inputs = Inputs(spark, data_dir)
    scored_df = deduplicate_messages(inputs.scored_messages(inputs.deployed_model()))
    return tuning.multipliers_for_budgets(scored_df, budgets_per_mille)
