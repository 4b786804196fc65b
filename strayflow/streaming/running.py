"""Helpers for starting streaming queries."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from strayflow.storage.folders import CheckpointMismatchError
from strayflow.storage.paths import StoragePath
from strayflow.storage.tables import UpsertTable
from strayflow.streaming.identity import stream_id

# A trigger is a processing-time interval, or AVAILABLE_NOW to process all available data and stop.
DEFAULT_TRIGGER = "5 seconds"
NO_DELAY_TRIGGER = "0 seconds"
AVAILABLE_NOW = "available-now"

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_POLL_SECONDS = 30
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LiveTable:
    """A running query and the table that it maintains."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    _late_by_batch: dict[int, int] = field(default_factory=dict)

    def result(self) -> DataFrame:
        """Wait for the query to terminate, periodically logging late-row counts, then read the table."""
        while not self.query.awaitTermination(_POLL_SECONDS):
            self.dropped_as_late()
        self.dropped_as_late()
        return self.read()

    def dropped_as_late(self) -> int:
        """Return the number of rows dropped by the watermark in this run, logging each affected batch once.

        Windowed counts are partially aggregated first, so late messages sharing a task, channel and window count once.
        """
        for progress in self.query.recentProgress:
            num_dropped = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if num_dropped and progress.batchId not in self._late_by_batch:
                self._late_by_batch[progress.batchId] = num_dropped
                _log.warning(
                    "batch %d: dropped %d rows that came after the horizon",
                    progress.batchId,
                    num_dropped,
                )
        return sum(self._late_by_batch.values())


def start_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    return _start(stream_df.sparkSession, writer, checkpoint, trigger, state_partitions)


def start_appending(
    stream_df: DataFrame, location: str, trigger: str = DEFAULT_TRIGGER
) -> LiveTable:
    """Append each row of a stream to a Parquet table, exactly once."""
    spark = stream_df.sparkSession
    data_path = f"{location}/rows"
    checkpoint = f"{location}/checkpoint"
    if (
        not StoragePath(spark, checkpoint).exists()
        and StoragePath(spark, f"{data_path}/_spark_metadata").names()
    ):
        raise CheckpointMismatchError(data_path)
    writer = stream_df.writeStream.format("parquet").option("path", data_path)
    query = _start(spark, writer, checkpoint, trigger, state_partitions=None)
    return LiveTable(
        query, lambda: spark.read.schema(stream_df.schema).parquet(data_path)
    )


def start_upserting(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    location: str,
    trigger: str,
    keep_when: Column | None = None,
    state_partitions: int | None = None,
) -> LiveTable:
    """Materialize a streaming aggregation as a table by upserting the groups updated in each batch.

    If ``keep_when`` is set, the table contains only the groups that currently satisfy it.
    """
    table = UpsertTable(
        aggregated_df.sparkSession, location, aggregated_df.schema, keys
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.claim(stream_id(updates_df))
        table.upsert(updates_df, batch_id, None if keep_when is None else ~keep_when)

    query = start_batches(
        aggregated_df,
        upsert_batch,
        f"{location}/checkpoint",
        trigger,
        "update",
        state_partitions,
    )
    return LiveTable(query, table.read)


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: str,
    state_partitions: int | None,
) -> StreamingQuery:
    trigger_kwargs = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    with _streaming_settings(spark, state_partitions):
        return (
            writer.trigger(**trigger_kwargs)
            .option("checkpointLocation", checkpoint)
            .start()
        )


@contextmanager
def _streaming_settings(
    spark: SparkSession, state_partitions: int | None
) -> Iterator[None]:
    """Temporarily default to off-heap RocksDB state and one partition per core, unless already configured.

    A checkpoint's partition count is fixed at creation, so set ``state_partitions`` if the cluster will scale up.
    A query copies the session config when it starts, so the original values can be restored right afterwards.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    original_conf = {key: spark.conf.get(key, None) for key in defaults}
    overrides = {
        key: value for key, value in defaults.items() if original_conf[key] is None
    }
    if state_partitions:
        overrides["spark.sql.shuffle.partitions"] = str(state_partitions)
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)
            if original_conf[key] is not None:
                spark.conf.set(key, original_conf[key])
