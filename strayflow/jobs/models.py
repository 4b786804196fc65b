"""Train models on historical data and refresh their statistics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strayflow import layout
from strayflow.functions.verdicts import is_attack
from strayflow.jobs.export import quarantine_incomplete
from strayflow.model import ClusterModel
from strayflow.operators.bounded import collect_bounded
from strayflow.operators.features import fit_scaling, with_features
from strayflow.operators.kmeans import learn_model, refit
from strayflow.operators.statistics import (
    distance_statistics,
    parse_statistics,
    statistics_problems,
)
from strayflow.operators.totals import cluster_totals
from strayflow.storage.model_store import ModelStore, ModelVersion
from strayflow.storage.scratch import materialize
from strayflow.storage.statistics_file import publish_statistics, read_statistics_lines
from strayflow.storage.tables import replace_table

_log = logging.getLogger(__name__)


def bootstrap_model(
    history: DataFrame, initial_model: ClusterModel, iterations: int, output_path: str
) -> ModelVersion:
    """Refit the initial centroids on historical data and write the model artifacts for a detector.

    Under ``output_path``, commit a version with centroids and statistics to ``models``, publish the same
    statistics as a text file to ``statistics``, and quarantine excluded rows in ``incomplete``.
    """
    store = ModelStore(history.sparkSession, f"{output_path}/models")
    version = store.commit(
        refit(
            quarantine_incomplete(history, f"{output_path}/incomplete"),
            initial_model,
            iterations,
        )
    )
    publish_statistics(store.clusters(version.number), f"{output_path}/statistics")
    return version


def learn_from_history(
    history: DataFrame, store: ModelStore, k: int, seed: int
) -> ModelVersion:
    """Fit at most ``k`` clusters on all complete connections and commit the model with its statistics."""
    return store.commit(learn_model(with_features(history), layout.DIMENSIONS, k, seed))


def learn_normal_traffic(
    history: DataFrame, store: ModelStore, k: int, seed: int, min_size: float = 0.1
) -> ModelVersion:
    """Train only on connections labelled normal, standardising features so byte counts do not dominate.

    Labels are noisy, so creating a cluster requires at least a fraction ``min_size / k`` of the rows.
    Scaling parameters are committed with the centroids and statistics, so detectors still pass in raw records.
    """
    normal_df = with_features(history.filter(~is_attack()))
    scaling = fit_scaling(normal_df)
    return store.commit(
        learn_model(
            normal_df,
            layout.DIMENSIONS,
            k,
            seed,
            scaling=scaling,
            min_share=min_size / k,
        )
    )


def compute_model_statistics(model: ClusterModel, history: DataFrame) -> ClusterModel:
    """Return the model with distance statistics from the complete connections. Centroids and weights are unchanged."""
    return model.with_stats(cluster_totals(with_features(history), model).distances)


def load_statistics(
    lines: DataFrame, report_path: str | None = None, strict: bool = False
) -> DataFrame:
    """Run ``parse_statistics`` after logging skipped line counts and optionally writing a table to ``report_path``."""
    problems = (
        statistics_problems(lines)
        if report_path is None
        else replace_table(statistics_problems(lines), report_path)
    )
    problem_counts = problems.groupBy("problem").agg(F.count("*"), F.min("line_no"))
    for row in collect_bounded(problem_counts, 2, "kinds of problem").to_pylist():
        _log.warning(
            "statistics file: %s: %d lines, the first at line %d", *row.values()
        )
    return parse_statistics(lines, strict)


def refresh_statistics(scored_df: DataFrame, statistics_path: str) -> DataFrame:
    """Upsert the statistics of scored records into the file published at ``statistics_path``.

    Return each cluster's statistics, ``records`` count and ``action``: ``inserted``, ``updated``, or ``kept``
    for a cluster without records.
    """
    stat_cols = ("mean_distance", "stddev_distance")
    stored_df = parse_statistics(
        read_statistics_lines(scored_df.sparkSession, statistics_path)
    ).alias("stored")
    action = (
        F.when(F.col("records").isNull(), "kept")
        .when(F.col("line_count").isNull(), "inserted")
        .otherwise("updated")
    )
    merged_df = (
        distance_statistics(scored_df)
        .alias("live")
        .join(stored_df, "cluster_id", "full")
        .select(
            "cluster_id",
            F.zeroifnull("records").alias("records"),
            *(
                F.coalesce(f"live.{name}", f"stored.{name}").alias(name)
                for name in stat_cols
            ),
            action.alias("action"),
        )
    )
    merged_df = materialize(merged_df, "statistics")
    publish_statistics(merged_df, statistics_path)
    return merged_df
