"""Queries that profile live traffic and detect issues that distance-based scoring misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strayflow import layout
from strayflow.operators.parsing import parse_records
from strayflow.operators.scoring import deduplicate_messages
from strayflow.plans.inputs import Inputs
from strayflow.reports import clusters, drift, feed


def producer_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each producer's redelivered, malformed and late message counts, and its longest gap between messages."""
    return feed.producer_health(Inputs(spark, data_dir).read("traffic_messages"))


def unseen_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find protocol and service pairs absent from history, which a model of numeric features cannot detect."""
    inputs = Inputs(spark, data_dir)
    return feed.new_channels(
        _read_traffic_records(inputs), inputs.read("connection_history")
    )


def approx_distinct_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct feature vector count per channel; low cardinality at high volume indicates a flood."""
    return feed.distinct_patterns(
        _read_traffic_records(Inputs(spark, data_dir), "features")
    )


def approx_frequent_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: repeated records that account for a large share of the feed."""
    return feed.frequent_patterns(
        _read_traffic_records(Inputs(spark, data_dir), "features")
    )


def cluster_traffic_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the producers, channels and byte totals of each cluster's live traffic."""
    inputs = Inputs(spark, data_dir)
    scored = inputs.scored_messages(inputs.centers(), ["src_bytes", "dst_bytes"])
    return clusters.traffic_profiles(deduplicate_messages(scored))


def cluster_population_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly drift of the live cluster distribution from the historical baseline."""
    inputs = Inputs(spark, data_dir)
    model = inputs.centers()
    scored = deduplicate_messages(inputs.scored_messages(model))
    return drift.population_drift(scored, inputs.history_vectors(), model)


def live_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly feature drift from the historical baseline to help decide when to retrain."""
    inputs = Inputs(spark, data_dir)
    # Deduplicate redeliveries before parsing, since a payload is smaller than its feature vector.
    messages = (
        inputs.read("traffic_messages")
        .select("message_id", "received_at", "payload")
        .distinct()
    )
    return drift.feature_drift(
        parse_records(messages, "payload", ["features"]), inputs.history_vectors()
    )


def _read_traffic_records(inputs: Inputs, *extra_fields: str) -> DataFrame:
    return parse_records(
        inputs.read("traffic_messages"),
        "payload",
        [*layout.ROUTING_FIELDS, *extra_fields],
    )
