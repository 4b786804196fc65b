"""Per-cluster distance statistics: measuring them, and the ``id,mean,stddev`` lines they are kept in."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strayflow.functions import verdicts
from strayflow.functions.numeric import clamped_mean
from strayflow.functions.text import strip, to_number
from strayflow.model import NOISE_FLOOR, ClusterModel, DistanceStats
from strayflow.operators.bounded import collect_bounded, create_local_df
from strayflow.operators.partitions import cached
from strayflow.operators.totals import to_totals

# IDs are written as doubles, which represent integers exactly up to this limit.
_ID_LIMIT = 2**53


class DuplicateClusterError(ValueError):
    """Raised when a statistics file has multiple well-formed lines for the same cluster."""


def distance_aggregates() -> list[Column]:
    """Return aggregate expressions for ``records``, ``mean_distance`` and population ``stddev_distance``."""
    return [
        F.count("*").alias("records"),
        clamped_mean("distance").alias("mean_distance"),
        F.stddev_pop("distance").alias("stddev_distance"),
    ]


def distance_statistics(
    scored_df: DataFrame, keys: Sequence[Column | str] = ("cluster_id",)
) -> DataFrame:
    """Compute the record count and the mean, stddev and maximum distance for each non-empty cluster."""
    return scored_df.groupBy(*keys).agg(
        *distance_aggregates(), F.max("distance").alias("max_distance")
    )


def prior_period_statistics(period_stats_df: DataFrame, period_col: str) -> DataFrame:
    """Compute pooled statistics over all prior periods, per cluster and period (null for the first period).

    Each period contributes its own squared deviations plus those of its mean from the running mean (Chan, Golub
    and LeVeque, 1983). The window functions process one row per period rather than individual records.
    """
    prior_window = (
        Window.partitionBy("cluster_id")
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    records = F.col("records")
    mean = F.col("mean_distance")
    prior_count = F.col("count_so_far")
    prior_mean = F.col("mean_so_far")
    cumulative_df = period_stats_df.withColumn(
        "count_so_far", F.sum(records).over(prior_window)
    ).withColumn("mean_so_far", F.sum(records * mean).over(prior_window) / prior_count)
    correction = (mean - prior_mean) ** 2 * prior_count / (prior_count + records)
    squared_deviations = records * (
        F.col("stddev_distance") ** 2 + F.coalesce(correction, F.lit(0.0))
    )
    return cumulative_df.select(
        "cluster_id",
        period_col,
        prior_mean.alias("mean_distance"),
        F.sqrt(F.sum(squared_deviations).over(prior_window) / prior_count).alias(
            "stddev_distance"
        ),
    )


def clipped_statistics(
    scored_df: DataFrame, model: ClusterModel, multiplier: float, iterations: int
) -> DataFrame:
    """Compute sigma-clipped statistics by iteratively dropping distances above ``mean + multiplier * stddev``.

    Returns one row per non-empty cluster: the initial count (``records``), the final count (``kept``), the
    statistics of the retained rows, and the number of iterations that dropped rows (``active_rounds``). An upper
    bound fully determines a cluster's retained rows, so only the bounds are carried between iterations.
    """
    spark = scored_df.sparkSession

    def collect_stats(df: DataFrame) -> DistanceStats:
        return to_totals(
            collect_bounded(distance_statistics(df), model.size, "clusters"), model
        ).distances

    upper_bounds = np.full(model.size, np.inf)
    active_rounds = np.zeros(model.size, int)
    with cached(scored_df.select("cluster_id", "distance")) as distances_df:
        initial_stats = stats = collect_stats(distances_df)
        for _ in range(iterations):
            upper_bounds = np.fmin(
                upper_bounds, stats.thresholds(multiplier) + NOISE_FLOOR
            )
            bounds_df = create_local_df(
                spark,
                "cluster_id bigint, upper double",
                [model.cluster_ids, upper_bounds],
            )
            retained_df = distances_df.join(
                F.broadcast(bounds_df), "cluster_id"
            ).filter("distance <= upper")
            previous_stats, stats = stats, collect_stats(retained_df)
            was_clipped = stats.count < previous_stats.count
            if not was_clipped.any():
                break
            active_rounds += was_clipped

    schema = """cluster_id bigint, records bigint, kept bigint, mean_distance double, stddev_distance double,
        active_rounds int"""
    counts = initial_stats.count.astype(int), stats.count.astype(int)
    clipped_df = create_local_df(
        spark,
        schema,
        [model.cluster_ids, *counts, stats.mean, stats.stddev, active_rounds],
    )
    return clipped_df.filter("records > 0")


def distance_quantiles(
    scored_df: DataFrame, percents: Sequence[int], accuracy: int = 2000
) -> DataFrame:
    """Compute ``records`` and distance percentiles ``p<percent>`` per cluster, with rank error up to 1/``accuracy``."""
    probabilities = [percent / 100 for percent in percents]
    quantiles_df = scored_df.groupBy("cluster_id").agg(
        F.count("*").alias("records"),
        F.percentile_approx("distance", probabilities, accuracy).alias("quantiles"),
    )
    percentile_cols = (
        F.col("quantiles")[index].alias(f"p{percent}")
        for index, percent in enumerate(percents)
    )
    return quantiles_df.select("cluster_id", "records", *percentile_cols)


def thresholds(stats_df: DataFrame, multipliers: Sequence[float]) -> DataFrame:
    """Return one row per cluster and ``multiplier``, with the resulting ``threshold``."""
    exploded_df = stats_df.withColumn("multiplier", F.explode(F.lit(list(multipliers))))
    return exploded_df.withColumn("threshold", verdicts.threshold(F.col("multiplier")))


def parse_statistics(lines_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the last well-formed ``line`` (by ``line_no``) for each cluster ID, and add its ``line_count``.

    If ``strict`` is set, raise ``DuplicateClusterError`` when an ID has multiple well-formed lines.
    """
    latest_stats = F.max_by(F.struct("mean_distance", "stddev_distance"), "line_no")
    stats_df = (
        _validate_statistics_lines(lines_df)
        .filter("well_formed")
        .groupBy("cluster_id")
        .agg(latest_stats.alias("last"), F.count("*").alias("line_count"))
        .select("cluster_id", "last.*", "line_count")
    )
    if strict and (duplicate := stats_df.filter("line_count > 1").first()):
        raise DuplicateClusterError(
            f"cluster {duplicate.cluster_id} has {duplicate.line_count} statistics lines"
        )
    return stats_df


def statistics_problems(lines_df: DataFrame) -> DataFrame:
    """Return the lines ``parse_statistics`` skips, with ``problem`` set to ``malformed`` or ``repeated_id``."""
    validated_df = _validate_statistics_lines(lines_df)
    last_line = F.max("line_no").over(Window.partitionBy("cluster_id"))
    duplicates_df = (
        validated_df.filter("well_formed")
        .withColumn("last_line", last_line)
        .filter("line_no < last_line")
    )
    malformed_df = validated_df.filter("NOT well_formed")
    return malformed_df.select(
        "line_no", "line", F.lit("malformed").alias("problem")
    ).union(duplicates_df.select("line_no", "line", F.lit("repeated_id")))


def format_statistics_line() -> Column:
    """A cluster's ``id,mean,stddev`` line, whose numbers read back exactly."""
    return F.concat_ws(",", "cluster_id", "mean_distance", "stddev_distance")


def _validate_statistics_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line and mark it ``well_formed`` if it is exactly three finite numbers, the first an integer ID."""
    numbers = F.transform(F.split(strip("line"), ","), to_number).alias("numbers")
    is_valid_id = f"id >= 0 AND id < {_ID_LIMIT} AND id = rint(id)"
    return (
        lines_df.select("line_no", "line", numbers)
        .selectExpr("*", "get(numbers, 0) AS id")
        .selectExpr(
            "line_no",
            "line",
            f"(size(numbers) = 3 AND size(array_compact(numbers)) = 3 AND {is_valid_id}) IS TRUE AS well_formed",
            "try_cast(id AS bigint) AS cluster_id",
            "get(numbers, 1) AS mean_distance",
            "get(numbers, 2) AS stddev_distance",
        )
    )
