"""Per-key event gap detection and burst sessionization.

To avoid skew from hot keys, events are pre-aggregated into time buckets rather than sent to a single task.
The per-key sort then sees one row per bucket, so its cost scales with the time range, not the event volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strayflow.functions.clock import micros, window_start

_GAP_SLOT = timedelta(seconds=30)


def longest_gaps(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    count_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute per key: ``events``, the sums of ``count_cols``, and ``longest_gap_us`` between consecutive events.

    Events with the same timestamp have a gap of 0. The gap is null for a key with a single event.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("events", *count_cols)]
    timestamps_df = (
        events_df.withColumn("events", F.lit(1))
        .groupBy(
            *keys,
            F.unix_micros(time_col).alias("at"),
            window_start(time_col, _GAP_SLOT).alias("slot"),
        )
        .agg(*sum_exprs)
    )
    gap_within_bucket = F.col("at") - F.lag("at").over(
        Window.partitionBy(*keys, "slot").orderBy("at")
    )
    buckets_df = (
        timestamps_df.withColumn("gap", gap_within_bucket)
        .groupBy(*keys, "slot")
        .agg(
            *sum_exprs,
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.max("gap").alias("gap"),
        )
    )
    gap_between_buckets = F.col("first") - F.lag("last").over(
        Window.partitionBy(*keys).orderBy("slot")
    )
    longest_gap = F.coalesce(F.max("gap"), F.when(F.sum("events") > 1, 0))
    gaps_df = buckets_df.withColumn("gap", F.greatest("gap", gap_between_buckets))
    return gaps_df.groupBy(*keys).agg(*sum_exprs, longest_gap.alias("longest_gap_us"))


def time_span_aggregates(time_col: str) -> list[Column]:
    """Return aggregate expressions for the earliest (``first_at``) and latest (``last_at``) event times."""
    return [F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at")]


def burst_fragments(
    anomalies_df: DataFrame, keys: Sequence[str], time_col: str, max_gap: timedelta
) -> DataFrame:
    """Compute ``first_at``, ``last_at``, ``anomalies`` and ``max_distance`` per key and ``max_gap`` time bucket.

    Events in the same bucket are less than ``max_gap`` apart, so each fragment belongs to exactly one burst.
    """
    return (
        anomalies_df.groupBy(*keys, window_start(time_col, max_gap).alias("slot"))
        .agg(
            *time_span_aggregates(time_col),
            F.count("*").alias("anomalies"),
            F.max("distance").alias("max_distance"),
        )
        .drop("slot")
    )


def with_burst_start(
    spans_df: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Sessionize spans (``first_at`` to ``last_at``) that are at most ``max_gap`` apart, adding ``burst_start``."""
    key_window = Window.partitionBy(*keys).orderBy("first_at")
    max_prior_end = F.max(F.unix_micros("last_at")).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_burst_start = F.coalesce(
        F.unix_micros("first_at") - max_prior_end > micros(max_gap), F.lit(True)
    )
    marked_df = spans_df.withColumn(
        "burst_start", F.when(is_burst_start, F.col("first_at"))
    )
    return marked_df.withColumn("burst_start", F.max("burst_start").over(key_window))


def burst_changes(
    bursts_df: DataFrame,
    fragments_df: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
) -> DataFrame:
    """Compute the changes from merging new, possibly out-of-order fragments into the existing bursts.

    Returns one row for each new or updated burst, and one row marked ``absorbed`` for each existing burst
    that was merged into a burst with an earlier start.
    """
    spans_df = bursts_df.withColumn("is_new", F.lit(False)).unionByName(
        fragments_df.withColumn("is_new", F.lit(True))
    )
    burst_window = Window.partitionBy(*keys, "burst_start")
    merged_df = with_burst_start(spans_df, keys, max_gap).select(
        *keys,
        "first_at",
        F.max("last_at").over(burst_window).alias("last_at"),
        F.sum("anomalies").over(burst_window).alias("anomalies"),
        F.max("max_distance").over(burst_window).alias("max_distance"),
        (F.col("first_at") > F.col("burst_start")).alias("absorbed"),
        F.max("is_new").over(burst_window).alias("changed"),
        "is_new",
    )
    return (
        merged_df.filter("changed AND NOT (absorbed AND is_new)")
        .drop("changed", "is_new")
        .distinct()
    )
