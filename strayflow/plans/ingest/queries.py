"""Queries that ingest raw messages, record lines and vector lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strayflow import layout
from strayflow.jobs.ingest import load_connections, load_vectors, quarantine_records
from strayflow.plans.inputs import Inputs, create_output_folder
from strayflow.sources.brokers import FolderBroker
from strayflow.streaming.running import AVAILABLE_NOW, start_appending


def traffic_stream_source(
    spark: SparkSession,
    data_dir: str,
    topics: str = "edge_traffic,core_traffic",
    output: str | None = None,
) -> DataFrame:
    """Subscribe to a list of topics and append their raw messages to a landing table."""
    messages_df = FolderBroker(
        Inputs(spark, data_dir).location("traffic_messages")
    ).stream(spark, topics)
    landing_df = start_appending(
        messages_df, output or create_output_folder(spark, "landing"), AVAILABLE_NOW
    ).result()
    return landing_df.drop("sent_at")


def traffic_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored capture files, labelled or not, into a typed table of connections."""
    lines_df = Inputs(spark, data_dir).read("record_lines")
    return load_connections(
        lines_df, create_output_folder(spark, "connections")
    ).accepted


def quarantine_malformed(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine every payload and stored line that cannot be scored, along with its rejection reason."""
    inputs = Inputs(spark, data_dir)
    messages_df = inputs.read("traffic_messages")
    lines_df = inputs.read("record_lines")
    return quarantine_records(
        messages_df, lines_df, create_output_folder(spark, "quarantine"), strict
    )


def training_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load dense and sparse training lines into one table of dense vectors."""
    lines_df = Inputs(spark, data_dir).read("training_lines")
    return load_vectors(lines_df, create_output_folder(spark, "vectors")).accepted.drop(
        "file_name"
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector and channel routing fields for each complete connection."""
    return (
        Inputs(spark, data_dir)
        .history_vectors()
        .select("record_id", *layout.ROUTING_FIELDS, "features")
    )
