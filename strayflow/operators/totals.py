"""Aggregate feature vectors into one row of totals per cluster.

Vectors are pre-aggregated within each partition, so even a heavily skewed cluster produces only one row
per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strayflow.functions.numeric import vector_sum
from strayflow.kernels.arrays import from_matrix, to_matrix
from strayflow.kernels.geometry import sums_by_position
from strayflow.model import ClusterModel, ClusterAggregates, DistanceStats

# Partial aggregates are collected directly to the driver if they hold at most this many values (8 MB).
# Above that, a shuffle first merges them into one row per cluster.
MAX_UNMERGED_VALUES = 1_000_000

_COUNTS = ("records", "anomalies", "accepted", "newcomers")
_TASK_SCHEMA = """
    cluster_id bigint, records bigint, mean_distance double, stddev_distance double,
    anomalies bigint, accepted bigint, sums array<double>, newcomers bigint
"""


def cluster_totals(
    vectors: DataFrame,
    model: ClusterModel,
    limits: np.ndarray | None = None,
    earlier: ClusterModel | None = None,
) -> ClusterAggregates:
    """Assign ``features`` to their nearest centers and aggregate them per cluster in a single pass.

    Vectors whose distance exceeds their cluster's entry in ``limits`` are excluded from the sums. If an
    ``earlier`` model is given, reassigned vectors are counted without having to store previous assignments.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = ClusterAggregates.zero(model)
        for batch in batches:
            totals += _batch_totals(
                to_matrix(batch["features"], model.dimensions), model, limits, earlier
            )
        yield _totals_to_record_batch(totals, model)

    if model.size == 0:
        return ClusterAggregates.zero(model)
    totals_df = vectors.select("features").mapInArrow(aggregate_partition, _TASK_SCHEMA)
    if totals_df.rdd.getNumPartitions() * model.centers.size > MAX_UNMERGED_VALUES:
        totals_df = _merge_tasks(totals_df, model.dimensions)
    return to_totals(totals_df.toArrow(), model)


def to_totals(table: pa.Table, model: ClusterModel) -> ClusterAggregates:
    """Merge partial aggregates by ``cluster_id``, in model order. Missing clusters and columns default to zero."""
    positions = np.searchsorted(model.cluster_ids, table["cluster_id"].to_numpy())

    def sum_counts(col_name: str) -> np.ndarray:
        total = np.zeros(model.size, np.int64)
        if col_name in table.column_names:
            np.add.at(total, positions, table[col_name].to_numpy())
        return total

    sums = np.zeros_like(model.centers)
    if "sums" in table.column_names:
        partial_sums = table["sums"].combine_chunks().flatten().fill_null(0.0)
        sums = sums_by_position(
            partial_sums.to_numpy().reshape(-1, model.dimensions), positions, model.size
        )
    records, mean, stddev = (
        table[col_name].to_numpy()
        for col_name in ("records", "mean_distance", "stddev_distance")
    )
    distance_stats = DistanceStats.of(positions, mean, model.size, records, stddev)
    return ClusterAggregates(
        distance_stats,
        sum_counts("anomalies"),
        sum_counts("accepted"),
        sums,
        sum_counts("newcomers"),
    )


def _batch_totals(
    points: np.ndarray,
    model: ClusterModel,
    limits: np.ndarray | None,
    earlier: ClusterModel | None,
) -> ClusterAggregates:
    positions, distances = model.nearest(points)
    all_false = np.zeros(len(points), bool)
    is_anomaly = all_false if limits is None else distances > limits[positions]
    is_reassigned = (
        all_false if earlier is None else earlier.nearest(points)[0] != positions
    )
    accepted = ~is_anomaly if is_anomaly.any() else slice(None)
    return ClusterAggregates(
        DistanceStats.of(positions, distances, model.size),
        np.bincount(positions[is_anomaly], minlength=model.size),
        np.bincount(positions[accepted], minlength=model.size),
        sums_by_position(points[accepted], positions[accepted], model.size),
        np.bincount(positions[is_reassigned], minlength=model.size),
    )


def _totals_to_record_batch(
    totals: ClusterAggregates, model: ClusterModel
) -> pa.RecordBatch:
    columns = {
        "cluster_id": model.cluster_ids,
        "records": totals.records,
        "mean_distance": totals.distances.mean,
        "stddev_distance": totals.distances.stddev,
        "anomalies": totals.anomalies,
        "accepted": totals.accepted,
        "sums": from_matrix(totals.sums),
        "newcomers": totals.newcomers,
    }
    return pa.record_batch(columns).filter(totals.records > 0)


def _merge_tasks(partials_df: DataFrame, dimensions: int) -> DataFrame:
    """Merge partial aggregates per cluster, pooling variances around the overall mean for numerical stability."""
    window = Window.partitionBy("cluster_id")
    records = F.col("records")
    mean = F.col("mean_distance")
    overall_mean = F.sum(records * mean).over(window) / F.sum(records).over(window)
    overall_mean = F.least(
        F.greatest(overall_mean, F.min(mean).over(window)), F.max(mean).over(window)
    )
    squared_deviations = records * (
        F.col("stddev_distance") ** 2 + (mean - F.col("overall_mean")) ** 2
    )
    return (
        partials_df.withColumn("overall_mean", overall_mean)
        .groupBy("cluster_id")
        .agg(
            F.max("overall_mean").alias("mean_distance"),
            F.sqrt(F.sum(squared_deviations) / F.sum(records)).alias("stddev_distance"),
            vector_sum("sums", dimensions).alias("sums"),
            *(F.sum(col_name).alias(col_name) for col_name in _COUNTS),
        )
    )
