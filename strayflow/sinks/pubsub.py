"""Publish verdicts to a pub/sub server directly from the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strayflow.functions import verdicts
from strayflow.sinks.batches import FolderSink


@dataclass(frozen=True)
class RedisServer:
    """Connection factory for ``redis://host:port/db``, or ``rediss://`` for TLS. Requires ``redis`` on executors."""

    url: str = field(repr=False)
    password: str | None = field(default=None, repr=False)

    def __call__(self) -> Any:
        try:
            import redis
        except ImportError as error:
            raise RuntimeError(
                "publishing to Redis needs the 'redis' package on every executor"
            ) from error
        return redis.Redis.from_url(self.url, password=self.password)


class ChannelPublisher(FolderSink):
    """Publishes each verdict to its channel and writes a delivery log for each micro-batch.

    ``connect`` returns a client with Redis-compatible ``pipeline`` and ``close`` methods. Each task opens
    one connection and sends one Arrow batch per round trip. Micro-batches already in the log are skipped.
    Delivery is at-least-once: duplicates occur only when a task or job fails mid-batch.
    """

    schema = "channel string, message string, published bigint, receivers bigint"

    def __init__(
        self, spark: SparkSession, log_location: str, connect: Callable[[], Any]
    ) -> None:
        super().__init__(spark, log_location)
        self._connect = connect

    def shape(self, df: DataFrame) -> DataFrame:
        connect = self._connect

        def publish_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as client:
                for batch in batches:
                    pipeline = client.pipeline(transaction=False)
                    for channel, message in zip(
                        batch["channel"].to_pylist(), batch["message"].to_pylist()
                    ):
                        pipeline.publish(channel, message)
                    yield batch.append_column(
                        "receivers", pa.array(pipeline.execute(), pa.int64())
                    )

        messages = df.select(verdicts.channel(), verdicts.message())
        published_df = messages.mapInArrow(
            publish_partition, "channel string, message string, receivers bigint"
        )
        return published_df.groupBy("channel", "message").agg(
            F.count("*").alias("published"), F.sum("receivers").alias("receivers")
        )
