"""Route verdicts to subscribers by protocol and service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strayflow.functions.verdicts import last_anomaly_at, verdict_counts
from strayflow.operators.bounded import lookup_join


def subscribe(
    verdicts: DataFrame, protocol_type: str | None = None, service: str | None = None
) -> DataFrame:
    """Filter batch or streaming verdicts by exact protocol and service. ``None`` matches any value."""
    for name, value in (("protocol_type", protocol_type), ("service", service)):
        if value is not None:
            verdicts = verdicts.filter(F.col(name) == value)
    return verdicts


def match_subscriptions(verdicts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Join each verdict to the ``subscription_id`` and ``subscriber_id`` of every matching subscription.

    A subscription matches messages received in ``[started_at, ended_at)`` with the same protocol and service;
    null is a wildcard. Each message is exploded into its four possible join keys, so wildcard matching
    needs no nested-loop join.
    """
    join_keys = F.expr("""array(
            named_struct('protocol_type', protocol_type, 'service', service),
            named_struct('protocol_type', protocol_type, 'service', string(NULL)),
            named_struct('protocol_type', string(NULL), 'service', service),
            named_struct('protocol_type', string(NULL), 'service', string(NULL)))""")
    keyed_subscriptions = subscriptions.select(
        F.struct("protocol_type", "service").alias("_selection"),
        "subscription_id",
        "subscriber_id",
        "started_at",
        "ended_at",
    )
    keyed_verdicts = verdicts.withColumn("_selection", F.explode(join_keys))
    return (
        lookup_join(
            keyed_verdicts, keyed_subscriptions, ["_selection"], "inner", "message_id"
        )
        .filter(
            "started_at <= received_at AND (ended_at IS NULL OR received_at < ended_at)"
        )
        .drop("_selection", "started_at", "ended_at")
    )


def subscription_totals(verdicts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one row per subscription with its ``records`` and ``anomalies`` counts and ``last_anomaly_at``."""
    by_subscription = match_subscriptions(verdicts, subscriptions).groupBy(
        "subscription_id"
    )
    totals = by_subscription.agg(*verdict_counts(), last_anomaly_at())
    all_subscriptions = subscriptions.select("subscription_id", "subscriber_id")
    return all_subscriptions.join(totals, "subscription_id", "left").fillna(
        0, ["records", "anomalies"]
    )
