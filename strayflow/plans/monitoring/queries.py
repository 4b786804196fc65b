"""Queries for subscriptions, dashboards and alerts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strayflow import layout
from strayflow.jobs.verdicts import store_verdicts
from strayflow.operators.routing import subscribe, subscription_totals
from strayflow.operators.scoring import deduplicate_messages
from strayflow.plans.inputs import Inputs, create_output_folder
from strayflow.streaming import monitors
from strayflow.streaming.running import AVAILABLE_NOW


def subscribe_filter(
    spark: SparkSession,
    data_dir: str,
    selections: Sequence[tuple[str, ...]] = (("udp",), ("tcp", "http")),
) -> DataFrame:
    """Store all verdicts, then return those matching each selection: a protocol, or a protocol and a service."""
    classified_df = Inputs(spark, data_dir).judged_messages(multiplier=0)
    stored_df = store_verdicts(classified_df, create_output_folder(spark, "verdicts"))
    views = (
        subscribe(stored_df, *names).withColumn("selection", F.lit(".".join(names)))
        for names in selections
    )
    return reduce(DataFrame.union, views).select(
        "selection", "message_id", *layout.ROUTING_FIELDS, "verdict"
    )


def subscriber_feed_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route each live verdict to the subscribers with a matching subscription active at its arrival time."""
    inputs = Inputs(spark, data_dir)
    classified_df = inputs.judged_stream(multiplier=0)
    output_dir = output or create_output_folder(spark, "feed")
    feed = monitors.start_subscriber_feed(
        classified_df,
        lambda: inputs.read("subscriptions"),
        output_dir,
        trigger=AVAILABLE_NOW,
    )
    return feed.result()


def subscription_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the traffic and anomalies that each subscription matched while it was active."""
    inputs = Inputs(spark, data_dir)
    return subscription_totals(
        deduplicate_messages(inputs.judged_messages(multiplier=0)),
        inputs.read("subscriptions"),
    )


def stream_channel_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain per-channel traffic and anomaly counts in five-minute windows, updated for late-arriving messages."""
    classified_df = Inputs(spark, data_dir).judged_stream(multiplier=0)
    output_dir = output or create_output_folder(spark, "windows")
    return monitors.start_channel_windows(
        classified_df, output_dir, trigger=AVAILABLE_NOW
    ).result()


def stream_channel_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a status table with each channel's running totals and latest verdict."""
    classified_df = Inputs(spark, data_dir).judged_stream(multiplier=0)
    output_dir = output or create_output_folder(spark, "status")
    return monitors.start_channel_status(
        classified_df, output_dir, trigger=AVAILABLE_NOW
    ).result()


def stream_anomaly_rate_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert when a channel's anomaly rate is high within a 15-minute sliding window."""
    classified_df = Inputs(spark, data_dir).judged_stream(multiplier=2)
    output_dir = output or create_output_folder(spark, "alerts")
    return monitors.start_rate_alerts(
        classified_df, output_dir, trigger=AVAILABLE_NOW
    ).result()


def stream_alerts_once(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit exactly one alert per anomalous message, even if the broker redelivers it."""
    classified_df = Inputs(spark, data_dir).judged_stream(multiplier=2)
    output_dir = output or create_output_folder(spark, "alerts")
    return monitors.start_alerts(
        classified_df, output_dir, trigger=AVAILABLE_NOW
    ).result()


def stream_anomaly_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize consecutive anomalies into bursts per producer and channel, so each attack produces one row."""
    classified_df = Inputs(spark, data_dir).judged_stream(multiplier=2)
    output_dir = output or create_output_folder(spark, "bursts")
    return monitors.start_bursts(
        classified_df, output_dir, trigger=AVAILABLE_NOW
    ).result()
