"""Score and classify records. Both steps are narrow transformations and never shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strayflow import layout
from strayflow.functions import verdicts
from strayflow.model import ClusterModel
from strayflow.operators.bounded import lookup_join
from strayflow.operators.measures import (
    SCORE_COLUMNS,
    nearest_center,
    nearest_center_per_model,
)
from strayflow.operators.parsing import parse_records
from strayflow.storage.scratch import materialize


def score_vectors(
    df: DataFrame, model: ClusterModel, column: str = "features"
) -> DataFrame:
    """Add ``cluster_id``, ``distance`` and that cluster's ``mean_distance`` and ``stddev_distance``.

    This acts as an inner join of each row to its nearest centre, so the result is empty if the model has no centres.
    """
    return nearest_center(model).add_to(df.filter(F.lit(model.size > 0)), column)


def score_vectors_by_page(
    df: DataFrame, pages: Iterable[ClusterModel], column: str = "features"
) -> DataFrame:
    """Like ``score_vectors``, but with the centres split into pages, as there may be too many for one model.

    Each page takes one pass, which keeps the nearest centre so far. Intermediate results are materialized, so only
    one page is in memory at a time. A single page costs no more than ``score_vectors``.
    """
    scored_df = None
    for page in pages:
        if scored_df is None:
            scored_df = nearest_center(page).add_to(df, column)
        elif page.size:
            score = F.struct(
                "distance", "cluster_id", "mean_distance", "stddev_distance"
            )
            best_df = scored_df.select(
                *df.columns, F.when(F.isnotnull("cluster_id"), score).alias("_best")
            )
            candidates_df = nearest_center(page).add_to(
                materialize(best_df, "scores"), column
            )
            scored_df = candidates_df.withColumn(
                "_best", F.least("_best", score)
            ).select(*df.columns, "_best.*")
    return scored_df.filter(F.isnotnull("cluster_id")).select(
        *df.columns, *SCORE_COLUMNS
    )


def score_lines(
    lines: DataFrame,
    column: str,
    model: ClusterModel,
    fields: Sequence[str] = layout.ROUTING_FIELDS,
) -> DataFrame:
    """Parse the well-formed records in ``column``, adding ``fields`` and the ``score_vectors`` columns."""
    return parse_records(
        lines.filter(F.lit(model.size > 0)), column, fields, nearest_center(model)
    )


def score_lines_per_model(
    lines: DataFrame, column: str, models: Sequence[ClusterModel]
) -> DataFrame:
    """Add ``scores``, an array with the ``score_lines`` result for each model. Lines are decoded only once."""
    measure = nearest_center_per_model(models, layout.DIMENSIONS)
    return parse_records(lines.filter(F.lit(len(models) > 0)), column, (), measure)


def with_statistics(
    scored_df: DataFrame, stats_df: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Replace the model's distance statistics with those in ``stats_df``, using a left join on ``keys``."""
    stat_columns = ("mean_distance", "stddev_distance")
    return lookup_join(
        scored_df.drop(*stat_columns),
        stats_df.select(*keys, *stat_columns),
        keys,
        "left",
        row_id,
    )


def classify(
    scored_df: DataFrame, multiplier: float, tolerance: float = 0.0
) -> DataFrame:
    """Add ``threshold``, which is ``mean + multiplier * stddev``, and ``verdict``.

    A record is anomalous if its distance exceeds the threshold by more than ``tolerance``. A record without
    statistics defaults to normal, with a null threshold to show it was not evaluated. Use ``tolerance`` when
    thresholds were computed on similar records: in a flood of identical ones, every distance equals the threshold.
    """
    exceeds_threshold = verdicts.exceeds_threshold(
        F.col("distance"), F.col("threshold"), tolerance
    )
    return scored_df.withColumn("threshold", verdicts.threshold(multiplier)).withColumn(
        "verdict",
        F.when(exceeds_threshold, verdicts.ANOMALOUS).otherwise(verdicts.NORMAL),
    )


def judge_lines(
    lines: DataFrame,
    column: str,
    model: ClusterModel,
    multiplier: float,
    tolerance: float = 0.0,
    fields: Sequence[str] = layout.ROUTING_FIELDS,
) -> DataFrame:
    """Score and classify every well-formed record line.

    If the model has no centres, all records default to normal with a null threshold.
    """
    return classify(
        parse_records(lines, column, fields, nearest_center(model)),
        multiplier,
        tolerance,
    )


def deduplicate_messages(df: DataFrame) -> DataFrame:
    """Drop redelivered messages. Call this after scoring so that only the few columns still in use are shuffled."""
    return df.dropDuplicates(["message_id"])


def distinct_anomalies(classified_df: DataFrame) -> DataFrame:
    """Return the anomalous messages, deduplicated by ``message_id``."""
    return deduplicate_messages(classified_df.filter(verdicts.is_anomalous()))
