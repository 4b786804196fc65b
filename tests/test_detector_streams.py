"""Tests for streaming detectors and trainers across micro-batches, shutdowns and restarts."""

import json
import sys
import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from strayflow.sinks.pubsub import RedisServer
from strayflow.sources import brokers
from strayflow.storage.model_store import ModelStore
from tests.builders import (
    at,
    make_dataframe,
    message,
    messages,
    record,
    collect_sorted_rows,
)


@pytest.fixture
def broker(tmp_path):
    (tmp_path / "broker").mkdir()
    return brokers.FolderBroker(str(tmp_path / "broker"))


def lines(spark, *texts):
    return make_dataframe(spark, "line string", [(text,) for text in texts])


class FailAfterCommitStore(ModelStore):
    """Model store that simulates a crash after committing a version but before Spark checkpoints the batch."""

    def commit(self, *args):
        super().commit(*args)
        raise InterruptedError("planned stop")


def test_credentials_are_passed_to_clients_but_omitted_from_repr(monkeypatch):
    # The hosts and password are fake test data.
    server = RedisServer("redis://pubsub.invalid:6379/0", "made-up-secret")
    kafka = brokers.open_broker(
        "kafka://broker.invalid:9092", {"kafka.sasl.jaas.config": "made-up-secret"}
    )
    client = SimpleNamespace(from_url=lambda url, password: (url, password))
    monkeypatch.setitem(sys.modules, "redis", SimpleNamespace(Redis=client))
    assert server() == ("redis://pubsub.invalid:6379/0", "made-up-secret")
    assert kafka.servers == "broker.invalid:9092"
    assert "made-up-secret" not in repr(server) + repr(kafka)


def test_kafka_starting_offsets_default_to_earliest_unless_overridden():
    # The host is fake test data.
    bootstrap_options = {"kafka.bootstrap.servers": "broker.invalid:9092"}
    kafka = brokers.open_broker("kafka://broker.invalid:9092")
    assert kafka.reader_options(["a", "b"]) == {
        **bootstrap_options,
        "subscribe": "a,b",
        "startingOffsets": "earliest",
    }
    assert kafka.writer_options() == bootstrap_options
    latest_offsets_broker = brokers.open_broker(
        "kafka://broker.invalid:9092", {"startingOffsets": "latest"}
    )
    assert latest_offsets_broker.reader_options(["a"])["startingOffsets"] == "latest"


def test_registered_topic_indices_are_stable_regardless_of_input_order(spark, tmp_path):
    assert brokers.register_topics(spark, str(tmp_path), ["b", "a"]) == ["b", "a"]
    assert brokers.register_topics(spark, str(tmp_path), ["c", "a"]) == ["b", "a", "c"]


def test_each_send_assigns_new_message_ids(spark, broker):
    for line in ("first", "second"):
        broker.send(
            brokers.to_outgoing(
                make_dataframe(spark, "no bigint, line string", [(0, line)]),
                "a",
                "no",
                F.lit(1),
            )
        )
    sent_df = spark.read.parquet(broker.location)
    assert collect_sorted_rows(sent_df, "message_id", "payload") == [
        (0, "first\n"),
        (2**44, "second\n"),
    ]


def test_messages_round_trip_through_kafka_records(spark):
    sent_df = messages(
        spark, message(1, topic="a"), message(2, topic="b", producer=None, payload=None)
    )
    kafka_records_df = (
        brokers.to_kafka_records(sent_df)
        .union(spark.sql("SELECT 'a', NULL, X'41FF'"))
        .selectExpr(
            "*",
            "int(length(value) <=> 2) AS partition",
            "7L AS offset",
            "now() AS timestamp",
            "1 AS timestampType",
        )
    )
    received_df = brokers.from_kafka_records(
        kafka_records_df, brokers.parse_topic_names("a,b,a")
    )
    assert received_df.dtypes == sent_df.dtypes
    assert collect_sorted_rows(
        received_df, "message_id", "topic", "producer_key", "payload"
    ) == [
        (7, "a", "1", record() + "\n"),
        (2**44 + 7, "a", None, "A\N{REPLACEMENT CHARACTER}"),
        (2**57 + 7, "b", None, None),
    ]


def assert_each_message_classified_once(classified_df, inputs):
    assert collect_sorted_rows(classified_df, "message_id") == collect_sorted_rows(
        inputs.scored_messages(inputs.centers()), "message_id"
    )
    assert classified_df.select("model_version").distinct().count() > 1
    assert classified_df.filter(
        "(verdict = 'anomalous') != coalesce(distance > threshold + 1e-5, false)"
    ).isEmpty()
