"""Read the standard tables from a data folder, where each is stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strayflow import layout
from strayflow.model import ClusterModel
from strayflow.operators.statistics import parse_statistics
from strayflow.sources.brokers import MESSAGE_SCHEMA
from strayflow.sources.files import stream_table
from strayflow.sources.models import (
    CENTERS_SCHEMA,
    ModelReleases,
    attach_statistics,
    read_model,
)


def _history_type(name: str) -> str:
    if name not in layout.FEATURES:
        return "string"
    return "double" if name in layout.RATE_FIELDS else "bigint"


SCHEMAS = {
    "traffic_messages": MESSAGE_SCHEMA,
    "connection_history": "record_id bigint, captured_at timestamp, "
    + ", ".join(f"{name} {_history_type(name)}" for name in layout.LABELLED_FIELDS),
    "record_lines": "line_id bigint, file_name string, line string",
    "training_lines": "line_id bigint, delivery_no bigint, file_name string, line string",
    "training_deliveries": "delivery_no bigint, delivered_at timestamp",
    "cluster_centers": CENTERS_SCHEMA,
    "cluster_stats_lines": "line_no bigint, line string",
    "subscriptions": """subscription_id bigint, subscriber_id bigint, protocol_type string, service string,
        started_at timestamp, ended_at timestamp""",
}


class Tables:
    """Reads the tables in a data folder, using explicit schemas to avoid schema inference."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = str(folder).rstrip("/")

    def location(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.location(name))

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.location(name), SCHEMAS[name])

    def centers(self) -> ClusterModel:
        """Load the deployed cluster centers and weights, without statistics."""
        return read_model(self.read("cluster_centers"))

    def statistics(self) -> DataFrame:
        """Parse the deployed statistics file into one row per cluster id."""
        return parse_statistics(self.read("cluster_stats_lines"))

    def deployed_model(self) -> ClusterModel:
        return attach_statistics(self.centers(), self.statistics())

    def releases(self) -> ModelReleases:
        return ModelReleases(
            self.spark, self.location("model_versions"), self.location("model_clusters")
        )
