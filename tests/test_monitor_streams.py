"""Tests for streaming monitors across batches. Each batch runs in a new query, so it also tests a restart."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from strayflow.functions.clock import HOUR
from strayflow.operators import bounded, partitions
from strayflow.operators.scoring import classify, score_lines
from strayflow.sources.brokers import FolderBroker
from strayflow.sources.tables import SCHEMAS
from strayflow.storage.folders import CheckpointMismatchError, NumberedFolders
from strayflow.streaming import monitors
from strayflow.streaming.running import AVAILABLE_NOW, start_appending
from tests.builders import (
    at,
    duration_model,
    make_dataframe,
    message,
    messages,
    collect_sorted_rows,
)


def anomaly_message(message_id, minute=0.0, **fields):
    return message(message_id, minute, **{"duration": 9, **fields})


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Publish a batch and run a monitor. With ``crash``, the first attempt fails right after writing its output."""
    broker = FolderBroker(str(tmp_path / "broker"))
    original_save = NumberedFolders.save

    def save_and_fail(*args):
        original_save(*args)
        raise InterruptedError("planned stop")

    def run_batch(start_monitor, *batch, crash=False, **options):
        broker.append(messages(spark, *batch).coalesce(1))
        classified_df = classify(
            score_lines(broker.stream(spark), "payload", duration_model()), 0
        )
        options.update(location=str(tmp_path / "table"), trigger=AVAILABLE_NOW)
        if crash:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(NumberedFolders, "save", save_and_fail)
                start_monitor(classified_df, **options).result()
        run_batch.live = start_monitor(classified_df, **options)
        return run_batch.live.result()

    return run_batch


def test_late_message_updates_its_window_exactly_once(feed):
    feed(monitors.start_channel_windows, message(1, 1, sent=1), message(2, 200))
    result_df = feed(
        monitors.start_channel_windows,
        anomaly_message(3, 201, sent=4.9),
        message(4, 202, sent=5),
        crash=True,
    )
    assert collect_sorted_rows(result_df.drop("channel")) == [
        (at(0), 2, 1, 9),
        (at(5), 1, 0, 0),
        (at(200), 1, 0, 0),
    ]


def test_watermark_closes_old_windows_but_retains_their_rows(feed):
    feed(
        monitors.start_channel_windows,
        message(1, 1),
        message(2, 200, sent=9999),
        horizon=HOUR,
    )
    result_df = feed(
        monitors.start_channel_windows,
        message(3, 201, sent=1),
        message(4, 201, sent=170),
        horizon=HOUR,
    )
    assert collect_sorted_rows(result_df, "window_start", "records") == [
        (at(0), 1),
        (at(170), 1),
        (at(200), 1),
    ]
    assert feed.live.dropped_as_late() == 1


def test_state_partition_count_is_configurable(spark, feed):
    feed(monitors.start_channel_status, message(1), state_partitions=3)
    assert feed.live.query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize(
    "kind", ["channel_status", "alerts", "bursts", "subscriber_feed"]
)
def test_monitor_rejects_existing_table_after_checkpoint_loss(
    spark, feed, tmp_path, kind
):
    wildcard_subscription_df = make_dataframe(
        spark, SCHEMAS["subscriptions"], [(1, 7, None, None, at(0), None)]
    )
    options = (
        {"subscriptions": lambda: wildcard_subscription_df}
        if kind == "subscriber_feed"
        else {}
    )
    feed(getattr(monitors, f"start_{kind}"), anomaly_message(1), **options)
    (tmp_path / "table/checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(
        (StreamingQueryException, CheckpointMismatchError), match="another checkpoint"
    ):
        feed(getattr(monitors, f"start_{kind}"), anomaly_message(2), **options)


def test_alert_is_retracted_when_window_anomaly_rate_drops(feed):
    result_df = feed(
        monitors.start_rate_alerts, anomaly_message(1, 0), anomaly_message(2, 1)
    )
    assert collect_sorted_rows(result_df, "window_start") == [
        (at(-10),),
        (at(-5),),
        (at(0),),
    ]
    result_df = feed(
        monitors.start_rate_alerts,
        *(message(10 + n, 5) for n in range(6)),
        message(20, 10),
        crash=True,
    )
    assert collect_sorted_rows(result_df.drop("channel")) == [
        (at(-10), 2, 2),
        (at(-5), 8, 2),
    ]


def test_out_of_order_message_does_not_overwrite_newer_status(feed):
    feed(
        monitors.start_channel_status,
        message(5, 10),
        anomaly_message(4, 10),
        message(1, 0, service="dns"),
    )
    result_df = feed(monitors.start_channel_status, anomaly_message(9, 3), crash=True)
    assert collect_sorted_rows(result_df) == [
        ("tcp.dns", 1, 0, 1, at(0), "normal", None),
        ("tcp.http", 3, 2, 5, at(10), "normal", at(10)),
    ]


def test_alerts_deduplicate_redeliveries_regardless_of_lateness(feed):
    feed(
        monitors.start_alerts,
        anomaly_message(1),
        anomaly_message(1),
        message(2),
        anomaly_message(4, 90_000),
    )
    result_df = feed(
        monitors.start_alerts, anomaly_message(1), anomaly_message(3), crash=True
    )
    assert collect_sorted_rows(result_df, "message_id") == [(1,), (3,), (4,)]
    assert not feed.live.query.lastProgress.stateOperators


@pytest.mark.parametrize("horizon", [None, HOUR])
def test_redeliveries_do_not_inflate_burst_anomaly_count(feed, horizon):
    feed(
        monitors.start_bursts,
        anomaly_message(1),
        anomaly_message(1),
        message(2),
        horizon=horizon,
    )
    result_df = feed(
        monitors.start_bursts, anomaly_message(1), anomaly_message(3), horizon=horizon
    )
    assert collect_sorted_rows(result_df, "anomalies") == [(2,)]


def test_bursts_extend_and_merge_across_batches(feed):
    first_batch = [
        anomaly_message(1, 0),
        anomaly_message(2, 10),
        anomaly_message(3, 30),
    ]
    first_batch += [
        anomaly_message(4, 30, producer=None),
        anomaly_message(5, 50, producer=None),
    ]
    assert feed(monitors.start_bursts, *first_batch).count() == 5
    feed(
        monitors.start_bursts,
        anomaly_message(1, 0),
        anomaly_message(6, 5, duration=20),
        anomaly_message(7, 27, producer=None),
        crash=True,
    )
    feed(monitors.start_bursts, message(8, 14))
    result_df = feed(
        monitors.start_bursts, anomaly_message(9, 15.01), anomaly_message(10, 30)
    )
    assert collect_sorted_rows(result_df.drop("channel")) == [
        (None, at(27), at(30), 2, 9),
        (None, at(50), at(50), 1, 9),
        ("1", at(0), at(10), 3, 20),
        ("1", at(15.01), at(15.01), 1, 9),
        ("1", at(30), at(30), 2, 9),
    ]


def test_burst_extends_across_midnight_without_rewriting_older_partitions(
    feed, tmp_path
):
    feed(monitors.start_bursts, anomaly_message(1, -9000), anomaly_message(2, 178))
    oldest_partition = min(tmp_path.glob("table/days/day=*"))
    files_before = sorted(oldest_partition.rglob("*"))
    result_df = feed(monitors.start_bursts, anomaly_message(3, 182), crash=True)
    assert collect_sorted_rows(result_df, "first_at", "last_at", "anomalies") == [
        (at(-9000), at(-9000), 1),
        (at(178), at(182), 2),
    ]
    assert sorted(oldest_partition.rglob("*")) == files_before


def test_subscriber_feed_deduplicates_only_against_overlapping_batches(
    spark, feed, monkeypatch
):
    options = {
        "subscriptions": lambda: make_dataframe(
            spark, SCHEMAS["subscriptions"], [(1, 7, None, None, at(0), None)]
        )
    }
    for i in (1, 2):
        feed(monitors.start_subscriber_feed, message(i, i), **options)
    batches_read = []
    original_read = NumberedFolders.read
    monkeypatch.setattr(
        NumberedFolders,
        "read",
        lambda *args: batches_read.extend(args[2:]) or original_read(*args),
    )
    result_df = feed(
        monitors.start_subscriber_feed, message(1, 1), message(3, 500), **options
    )
    assert batches_read == [[0]] and collect_sorted_rows(result_df, "message_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_subscriber_feed_delivers_exactly_once_and_picks_up_new_subscriptions(
    spark, feed
):
    subscription_rows = []
    options = {
        "subscriptions": lambda: make_dataframe(
            spark, SCHEMAS["subscriptions"], subscription_rows
        )
    }
    assert feed(monitors.start_subscriber_feed, message(1, 0), **options).isEmpty()
    subscription_rows += [
        (1, 7, None, None, at(0), None),
        (2, 7, "tcp", None, at(0), None),
        (3, 8, None, "http", at(1), at(2)),
    ]
    feed(
        monitors.start_subscriber_feed,
        message(2, 1),
        message(3, 2),
        crash=True,
        **options,
    )
    result_df = feed(
        monitors.start_subscriber_feed,
        message(2, 1),
        message(4, 1, service="dns"),
        **options,
    )
    assert collect_sorted_rows(result_df, "subscriber_id", "message_id") == [
        (7, 2),
        (7, 3),
        (7, 4),
        (8, 2),
    ]


@pytest.mark.parametrize("broadcast_rows", [1000, 2], ids=["broadcast", "shuffled"])
def test_subscriber_feed_scales_task_count_with_delivery_volume(
    spark, feed, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", broadcast_rows)
    subscription_rows = [(i, i % 10, None, None, at(0), None) for i in range(15)]
    options = {
        "subscriptions": lambda: make_dataframe(
            spark, SCHEMAS["subscriptions"], subscription_rows
        )
    }
    feed(monitors.start_subscriber_feed, *map(message, range(400)), **options)
    result_df = feed(
        monitors.start_subscriber_feed, *map(message, range(300, 800)), **options
    )
    assert collect_sorted_rows(result_df, "subscriber_id", "message_id") == [
        (subscriber_id, message_id)
        for subscriber_id in range(10)
        for message_id in range(800)
    ]
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("table/rows/*/*.parquet")
        )
        <= 300
    )


def test_ingestion_resumes_without_losing_or_duplicating_rows(spark, tmp_path):
    broker = FolderBroker(str(tmp_path / "broker"))
    for batch in (
        [message(1, topic="a"), message(2, topic="A")],
        [message(1, topic="a"), message(3, topic="b")],
    ):
        broker.append(messages(spark, *batch))
        ingested_df = start_appending(
            broker.stream(spark, "a,b,a"), str(tmp_path / "landed"), AVAILABLE_NOW
        ).result()
    assert collect_sorted_rows(ingested_df, F.col("message_id")) == [(1,), (1,), (3,)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
