"""Message brokers backed by Kafka or by a folder of Parquet files.

Both accept records from ``to_outgoing``, assign ids and timestamps, and deliver rows matching ``MESSAGE_SCHEMA``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from operator import methodcaller
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strayflow.sources.files import stream_table
from strayflow.storage.folders import NumberedFolders

MESSAGE_SCHEMA = """
    message_id bigint, topic string, producer_key string, sent_at timestamp, received_at timestamp,
    payload string
"""
DEFAULT_TOPIC = "traffic_data"

_KAFKA_SCHEME = "kafka://"

# A Kafka record's message id is bit-packed from its topic's index in the subscription, its partition and its offset.
_TOPIC_BITS = 6
_PARTITION_BITS = 13
_OFFSET_BITS = 44


class Broker(Protocol):
    def stream(self, spark: SparkSession, topics: str | None) -> DataFrame:
        """Stream messages from a comma-separated list of topics."""

    def send(self, records: DataFrame) -> None:
        """Append each record to its topic."""


@dataclass(frozen=True)
class FolderBroker:
    """A broker backed by Parquet files. It can stream any stored table of messages."""

    location: str

    def stream(self, spark: SparkSession, topics: str | None = None) -> DataFrame:
        messages = stream_table(spark, self.location, MESSAGE_SCHEMA)
        return (
            messages
            if topics is None
            else messages.filter(F.col("topic").isin(parse_topic_names(topics)))
        )

    def send(self, records: DataFrame) -> None:
        """Append records as a new batch, deriving message ids from the batch number and ``record_no``."""
        base_id = self._sendings(records.sparkSession).next_number() << _OFFSET_BITS
        timestamps = ("now() AS sent_at", "now() AS received_at")
        self.append(
            records.selectExpr(
                f"{base_id} + record_no AS message_id",
                "topic",
                "producer_key",
                *timestamps,
                "payload",
            )
        )

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have ids and timestamps, such as those copied from another broker."""
        batch_folders = self._sendings(messages.sparkSession)
        batch_folders.save(
            batch_folders.next_number(), messages.write.format("parquet")
        )

    def _sendings(self, spark: SparkSession) -> NumberedFolders:
        return NumberedFolders(spark, self.location, "sending")


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by a Kafka cluster. Requires the ``spark-sql-kafka`` package.

    ``options`` are passed through to the connector. Use them for credentials (``kafka.sasl.jaas.config``), rate
    limits (``maxOffsetsPerTrigger``) and ``minPartitions``, which spreads a hot partition over many tasks.
    New streams start at the earliest offsets unless overridden. Message ids include the topic index.
    A ``registry`` folder keeps these indexes stable even if a later run lists the topics differently.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    registry: str | None = None

    def stream(self, spark: SparkSession, topics: str | None = None) -> DataFrame:
        names = parse_topic_names(DEFAULT_TOPIC if topics is None else topics)
        records = (
            spark.readStream.format("kafka")
            .options(**self.reader_options(names))
            .load()
        )
        return from_kafka_records(
            records,
            register_topics(spark, self.registry, names) if self.registry else names,
        )

    def send(self, records: DataFrame) -> None:
        to_kafka_records(records).write.format("kafka").options(
            **self.writer_options()
        ).save()

    def reader_options(self, topics: Sequence[str]) -> dict[str, str]:
        return {
            "startingOffsets": "earliest",
            **self.writer_options(),
            "subscribe": ",".join(topics),
        }

    def writer_options(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers}


def open_broker(
    address: str, options: Mapping[str, str] | None = None, registry: str | None = None
) -> Broker:
    """Return a ``KafkaBroker`` for ``kafka://host:port[,host:port...]``, otherwise a ``FolderBroker``."""
    if address.startswith(_KAFKA_SCHEME):
        return KafkaBroker(address.removeprefix(_KAFKA_SCHEME), options or {}, registry)
    return FolderBroker(address)


def register_topics(
    spark: SparkSession, registry: str, topics: Sequence[str]
) -> list[str]:
    """Add new topics to the registry folder and return all registered topics in registration order."""
    entries = NumberedFolders(spark, registry, "topic")
    registered_topics = [
        entries.path(number).read_bytes().decode() for number in entries.numbers()
    ]
    for topic in topics:
        if topic not in registered_topics:
            entries.publish(
                len(registered_topics), methodcaller("write_bytes", topic.encode())
            )
            registered_topics.append(topic)
    return registered_topics


def parse_topic_names(topics: str) -> list[str]:
    """Split and deduplicate a comma-separated topic list, preserving order. Names are not trimmed or normalized."""
    names = [name for name in dict.fromkeys(topics.split(",")) if name]
    if not names:
        raise ValueError("name at least one topic")
    return names


def to_outgoing(
    lines: DataFrame, topic: str, record_no_col: str, producer_key: Column
) -> DataFrame:
    """Build one outgoing record per non-null ``line``. The payload is the unvalidated line plus a newline."""
    return lines.filter(F.isnotnull("line")).select(
        F.col(record_no_col).cast("bigint").alias("record_no"),
        F.lit(topic).alias("topic"),
        producer_key.cast("string").alias("producer_key"),
        F.concat("line", F.lit("\n")).alias("payload"),
    )


def from_kafka_records(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Convert Kafka source rows to messages. Message ids are stable as long as new topics are listed last.

    A Kafka record has a single timestamp. It becomes ``received_at``, and also ``sent_at`` if the producer set it.
    """
    if len(topics) > 1 << _TOPIC_BITS:
        raise ValueError(f"a stream can subscribe to at most {1 << _TOPIC_BITS} topics")
    topic_index = F.array_position(F.lit(list(topics)), F.col("topic")) - 1
    topic_partition_id = F.shiftleft(topic_index, _PARTITION_BITS) + F.col("partition")
    is_in_range = (F.col("partition") < 1 << _PARTITION_BITS) & (
        F.col("offset") < 1 << _OFFSET_BITS
    )
    message_id = F.when(
        is_in_range, F.shiftleft(topic_partition_id, _OFFSET_BITS) + F.col("offset")
    ).otherwise(
        F.raise_error("a Kafka partition or offset is too large for a message id")
    )
    return records.select(
        message_id.alias("message_id"),
        "topic",
        F.make_valid_utf8(F.col("key").cast("string")).alias("producer_key"),
        F.when(F.col("timestampType") == 0, F.col("timestamp")).alias("sent_at"),
        F.col("timestamp").alias("received_at"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
    )


def to_kafka_records(records: DataFrame) -> DataFrame:
    """Convert outgoing records to the schema expected by the Kafka sink."""
    return records.selectExpr(
        "topic", "binary(producer_key) AS key", "binary(payload) AS value"
    )
