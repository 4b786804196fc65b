"""Tables maintained incrementally from a stream of scored messages: counts, alerts, incidents and feeds.

By default late data is never dropped, so counts and incidents keep state in RocksDB indefinitely. Long-running
jobs can set ``horizon``, the watermark delay beyond which late or redelivered messages are dropped;
``LiveTable.dropped_as_late`` reports them. ``state_partitions`` applies only when a checkpoint is first created.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strayflow.functions import verdicts
from strayflow.functions.clock import MINUTE, interval, micros
from strayflow.operators.partitions import cached, estimate_partition_count
from strayflow.operators.routing import match_subscriptions
from strayflow.operators.timelines import burst_changes, burst_fragments
from strayflow.storage.slotted import DeduplicatedLog, SpanTable
from strayflow.streaming.identity import stream_id
from strayflow.streaming.redeliveries import deduplicate_stream
from strayflow.streaming.running import (
    DEFAULT_TRIGGER,
    LiveTable,
    start_batches,
    start_upserting,
)

_BURST_KEYS = ("producer_key", "channel")
_BURST_SCHEMA = """
    producer_key string, channel string, first_at timestamp, last_at timestamp, anomalies bigint,
    max_distance double
"""
_FEED_SCHEMA = "subscriber_id bigint, message_id bigint, received_at timestamp, channel string, message string"


def start_channel_windows(
    judged: DataFrame,
    location: str,
    window: timedelta = 5 * MINUTE,
    horizon: timedelta | None = None,
    trigger: str = DEFAULT_TRIGGER,
    state_partitions: int | None = None,
) -> LiveTable:
    """Count records and anomalies per channel and event-time window. Late messages update their window.

    Event time is ``sent_at``, falling back to ``received_at``. With a ``horizon``, it is also capped at
    ``received_at`` so that producer clock skew cannot advance the watermark and close all windows early.
    """
    event_time_fn = F.coalesce if horizon is None else F.least
    events_df = judged.withColumn("event_time", event_time_fn("sent_at", "received_at"))
    counts_df = _window_counts(
        events_df,
        "event_time",
        window,
        window,
        horizon,
        F.max("distance").alias("max_distance"),
    )
    return start_upserting(
        counts_df,
        ["window_start", "channel"],
        location,
        trigger,
        state_partitions=state_partitions,
    )


def start_rate_alerts(
    judged: DataFrame,
    location: str,
    window: timedelta = 15 * MINUTE,
    slide: timedelta = 5 * MINUTE,
    min_anomalies: int = 2,
    min_share: float = 0.25,
    horizon: timedelta | None = None,
    trigger: str = DEFAULT_TRIGGER,
    state_partitions: int | None = None,
) -> LiveTable:
    """Maintain a table of sliding windows in which a channel's anomaly count and rate meet the thresholds.

    An alert is retracted when later normal traffic brings its window's anomaly rate below ``min_share``.
    """
    counts_df = _window_counts(judged, "received_at", window, slide, horizon)
    should_alert = (F.col("anomalies") >= min_anomalies) & (
        F.col("anomalies") >= F.col("records") * min_share
    )
    return start_upserting(
        counts_df,
        ["window_start", "channel"],
        location,
        trigger,
        should_alert,
        state_partitions,
    )


def start_channel_status(
    judged: DataFrame,
    location: str,
    trigger: str = DEFAULT_TRIGGER,
    state_partitions: int | None = None,
) -> LiveTable:
    """Maintain each channel's totals and latest verdict, determined by ``received_at`` rather than arrival order."""
    aggregated_df = judged.groupBy(verdicts.channel()).agg(
        *verdicts.verdict_counts(),
        F.max(F.struct("received_at", "message_id", "verdict")).alias("latest"),
        verdicts.last_anomaly_at(),
    )
    status_df = aggregated_df.select(
        "channel",
        "records",
        "anomalies",
        *(
            F.col("latest")[name].alias(f"last_{name}")
            for name in ("message_id", "received_at", "verdict")
        ),
        "last_anomaly_at",
    )
    return start_upserting(
        status_df, ["channel"], location, trigger, state_partitions=state_partitions
    )


def start_alerts(
    judged: DataFrame, location: str, trigger: str = DEFAULT_TRIGGER
) -> LiveTable:
    """Append one alert per anomalous message, even if it is late or redelivered. The query is stateless."""
    anomalies_df = judged.filter(verdicts.is_anomalous()).select(
        "message_id",
        "producer_key",
        "received_at",
        verdicts.channel(),
        "cluster_id",
        "distance",
    )
    alert_log = DeduplicatedLog(
        judged.sparkSession,
        location,
        anomalies_df.schema,
        ["message_id"],
        "received_at",
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        alert_log.append(batch_df.distinct(), stream_id(batch_df), batch_id)

    return LiveTable(
        start_batches(anomalies_df, append_batch, f"{location}/checkpoint", trigger),
        alert_log.read,
    )


def start_bursts(
    judged: DataFrame,
    location: str,
    max_gap: timedelta = 5 * MINUTE,
    horizon: timedelta | None = None,
    trigger: str = DEFAULT_TRIGGER,
    state_partitions: int | None = None,
) -> LiveTable:
    """Sessionize anomalies by producer and channel into one row per incident, splitting on gaps over ``max_gap``.

    A late anomaly may extend an existing incident or merge two. Each batch is aggregated into fragments, which
    are merged only with incidents ending no more than ``max_gap`` before the earliest fragment.
    """
    table = SpanTable(
        judged.sparkSession, location, _BURST_SCHEMA, [*_BURST_KEYS, "first_at"]
    )
    anomalies_df = judged.filter(verdicts.is_anomalous()).select(
        "message_id", "producer_key", verdicts.channel(), "received_at", "distance"
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.claim(stream_id(batch_df))
        with cached(
            burst_fragments(batch_df, _BURST_KEYS, "received_at", max_gap)
        ) as fragments_df:
            earliest_micros = fragments_df.agg(
                F.min(F.unix_micros("first_at"))
            ).first()[0]
            if earliest_micros is not None:
                candidates_df = table.ending_since(
                    earliest_micros - micros(max_gap), before_version=batch_id
                )
                changes_df = burst_changes(
                    candidates_df, fragments_df, _BURST_KEYS, max_gap
                )
                table.upsert(changes_df, batch_id, delete_when=F.col("absorbed"))

    deduped_df = deduplicate_stream(anomalies_df, horizon)
    query = start_batches(
        deduped_df,
        merge_batch,
        f"{location}/checkpoint",
        trigger,
        state_partitions=state_partitions,
    )
    return LiveTable(query, table.read)


def start_subscriber_feed(
    judged: DataFrame,
    subscriptions: Callable[[], DataFrame],
    location: str,
    trigger: str = DEFAULT_TRIGGER,
) -> LiveTable:
    """Deliver each verdict exactly once to every subscriber with a matching active subscription.

    ``subscriptions`` is called for every batch, so changes take effect without a restart. Files are sorted
    by subscriber to enable data skipping when filtering on ``subscriber_id``. The query is stateless.
    """
    keys = ["subscriber_id", "message_id"]
    feed_log = DeduplicatedLog(
        judged.sparkSession, location, _FEED_SCHEMA, keys, "received_at"
    )
    messages_df = judged.select(
        "message_id", "received_at", "protocol_type", "service", "verdict"
    )

    def deliver_batch(batch_df: DataFrame, batch_id: int) -> None:
        subs_df = subscriptions()
        with cached(batch_df.distinct()) as deduped_df:
            # A message can match any number of subscribers, so base the partition count on the join output.
            num_partitions = estimate_partition_count(
                match_subscriptions(deduped_df, subs_df)
            )
            matches_df = match_subscriptions(
                deduped_df.repartition(num_partitions, "message_id"), subs_df
            ).drop("subscription_id")
            # Already partitioned before the fan-out: this shuffles only if subscriptions were too large to broadcast.
            unique_matches_df = matches_df.repartition(
                num_partitions, "message_id"
            ).distinct()
            deliveries_df = unique_matches_df.select(
                *keys, "received_at", verdicts.channel(), verdicts.message()
            )
            feed_log.append(deliveries_df, stream_id(batch_df), batch_id)

    return LiveTable(
        start_batches(messages_df, deliver_batch, f"{location}/checkpoint", trigger),
        feed_log.read,
    )


def _window_counts(
    judged: DataFrame,
    time_col: str,
    window: timedelta,
    slide: timedelta,
    horizon: timedelta | None,
    *extra_aggs: Column,
) -> DataFrame:
    if horizon is not None:
        judged = judged.withWatermark(time_col, interval(horizon))
    windows = F.window(time_col, interval(window), interval(slide))
    counts_df = judged.groupBy(windows, verdicts.channel()).agg(
        *verdicts.verdict_counts(), *extra_aggs
    )
    return counts_df.select(
        F.col("window.start").alias("window_start"), *counts_df.columns[1:]
    )
