"""Retrain the latest model and release the candidate only if it performs better on labelled records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strayflow import layout
from strayflow.functions import verdicts
from strayflow.functions.numeric import is_finite
from strayflow.jobs.export import quarantine_incomplete
from strayflow.model import ClusterModel
from strayflow.operators.bounded import create_cluster_df
from strayflow.operators.kmeans import refit
from strayflow.operators.measures import nearest_center_per_model
from strayflow.operators.parsing import (
    RECORD_ERROR_COLUMNS,
    diagnose_records,
    validate_records,
)
from strayflow.reports.evaluation import confusion_counts_by_cluster
from strayflow.sinks.screened import write_with_quarantine
from strayflow.storage.model_store import ModelStore, ModelVersion, ModelUpdate
from strayflow.storage.tables import read_table, replace_table

_ROLES = ("incumbent", "candidate")
_COUNTS = ["records", "false_alarms", "missed"]


def retrain_and_release(
    store: ModelStore,
    history: DataFrame,
    lines: DataFrame,
    location: str,
    iterations: int = 5,
    multiplier: float = 2.0,
) -> DataFrame:
    """Refit the latest stored model on normal ``history`` records and evaluate both models on labelled ``lines``.

    The candidate and its statistics are committed only if it makes strictly fewer errors; otherwise it is never
    visible to detectors. Returns error counts per model and cluster, and whether each model is now ``deployed``.
    Writes this ``report``, the ``incomplete`` history rows, and the ``trial`` scores and rejects under ``location``.
    """
    spark = history.sparkSession
    normal_df = quarantine_incomplete(history, f"{location}/incomplete").filter(
        ~verdicts.is_attack()
    )

    def train_and_evaluate(incumbent: ModelVersion) -> ModelUpdate | None:
        models = incumbent.model, refit(normal_df, incumbent.model, iterations)
        measure = nearest_center_per_model(models, layout.DIMENSIONS)
        validated_df = diagnose_records(
            validate_records(lines, "line", [layout.LABEL], measure)
        )
        trial = write_with_quarantine(
            validated_df,
            f"{location}/trial",
            [layout.LABEL, "scores"],
            RECORD_ERROR_COLUMNS,
        )
        # Safe to collect: at most one row per model and cluster.
        confusion_counts = confusion_counts_by_cluster(
            trial.accepted, multiplier
        ).toArrow()
        error_counts = [0, 0]
        for row in confusion_counts.to_pylist():
            error_counts[row["place"]] += row["false_alarms"] + row["missed"]
        best_index = int(error_counts[1] < error_counts[0])
        report_df = _build_comparison_report(
            models, spark.createDataFrame(confusion_counts), best_index, multiplier
        )
        replace_table(report_df, f"{location}/report")
        return ModelUpdate(models[1], incumbent.progress) if best_index else None

    store.update(train_and_evaluate)
    return read_table(spark, f"{location}/report")


def _build_comparison_report(
    models: Sequence[ClusterModel],
    counts_df: DataFrame,
    best_index: int,
    multiplier: float,
) -> DataFrame:
    def build_cluster_stats(index: int) -> DataFrame:
        model = models[index]
        schema = "mean_distance double, stddev_distance double"
        clusters_df = create_cluster_df(
            counts_df.sparkSession, model, schema, model.stats.mean, model.stats.stddev
        )
        return clusters_df.withColumns(
            {"place": F.lit(index), "model": F.lit(_ROLES[index])}
        )

    has_finite_stats = is_finite(F.col("mean_distance")) & is_finite(
        F.col("stddev_distance")
    )
    threshold = F.when(has_finite_stats, verdicts.threshold(multiplier)).alias(
        "threshold"
    )
    joined_df = (
        build_cluster_stats(0)
        .union(build_cluster_stats(1))
        .join(counts_df, ["place", "cluster_id"], "left")
        .fillna(0, _COUNTS)
    )
    deployed = (F.col("place") == best_index).alias("deployed")
    return joined_df.select(
        "model", "cluster_id", "center", threshold, *_COUNTS, deployed
    )
