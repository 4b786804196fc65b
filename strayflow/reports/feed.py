"""Feed reports on producer health, channels and floods. None requires a model."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strayflow import layout
from strayflow.functions import verdicts
from strayflow.functions.clock import HOUR, MINUTE, micros, window_start
from strayflow.operators.bounded import lookup_join
from strayflow.operators.parsing import validate_records
from strayflow.operators.scoring import deduplicate_messages
from strayflow.operators.timelines import longest_gaps
from strayflow.storage.scratch import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%, and small counts are nearly exact.
_SKETCH_BITS = 14


def producer_health(messages: DataFrame, late_after: timedelta = MINUTE) -> DataFrame:
    """Return each producer's total, redelivered, malformed, late and undated message counts and longest arrival gap."""
    sent_us = F.unix_micros("sent_at")
    received_us = F.unix_micros("received_at")
    quality_flags = {
        "malformed": ~F.col("well_formed"),
        "late": F.coalesce(
            received_us > F.try_add(sent_us, F.lit(micros(late_after))), F.lit(False)
        ),
        "undated": sent_us.isNull(),
    }
    deduplicated = (
        validate_records(messages, "payload", fields=())
        .withColumns({name: flag.cast("int") for name, flag in quality_flags.items()})
        .groupBy("message_id", "producer_key", "received_at", *quality_flags)
        .agg((F.count("*") - 1).alias("redeliveries"))
    )
    health = longest_gaps(
        deduplicated, ["producer_key"], "received_at", ["redeliveries", *quality_flags]
    )
    return health.withColumnRenamed("events", "messages")


def new_channels(records: DataFrame, history: DataFrame) -> DataFrame:
    """Return protocol and service pairs absent from history, with their record count, producer count and time range."""
    known_channels = history.select(*layout.ROUTING_FIELDS).distinct()
    unmatched = lookup_join(
        records, known_channels, layout.ROUTING_FIELDS, "left_anti", "message_id"
    )
    return (
        deduplicate_messages(unmatched)
        .groupBy(*layout.ROUTING_FIELDS)
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("producer_key").alias("producers"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def distinct_patterns(records: DataFrame) -> DataFrame:
    """Return the record count and approximate distinct count of ``features`` per channel and hour.

    Rows with a null hour hold channel totals, computed by merging the hourly sketches so the input is scanned once.
    """
    # Hash inside a generator, or Spark would inline the hash into the aggregate and sort whole vectors there.
    hashed = records.withColumn("pattern", F.explode(F.array(F.xxhash64("features"))))
    hourly_sketches = hashed.groupBy(
        verdicts.channel(), window_start("received_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg("pattern", _SKETCH_BITS).alias("sketch"),
    )
    distinct_estimate = F.least(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.sum("records")
    )
    return (
        hourly_sketches.withColumn(
            "hour_start", F.explode(F.array("hour_start", F.lit(None)))
        )
        .groupBy("channel", "hour_start")
        .agg(F.sum("records").alias("records"), distinct_estimate.alias("patterns"))
    )


def frequent_patterns(
    records: DataFrame, min_share: float = 0.003, max_error: float = 0.0005
) -> DataFrame:
    """Detect floods: channel and ``features`` pairs that account for at least ``min_share`` of the records.

    Nearly all patterns occur once, so exact counts would shuffle the whole feed. Instead, each Arrow batch
    emits only patterns whose share of its rows exceeds ``max_error`` (lossy counting; Manku and Motwani,
    2002). ``records`` therefore undercounts by at most ``max_error`` times the total row count. Every pattern
    with a share of at least ``min_share`` is reported, and none below ``min_share - max_error``.
    """

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices, counts = np.unique(
                batch["fingerprint"].to_numpy(), return_index=True, return_counts=True
            )
            is_frequent = counts > max_error * len(batch)
            # Append a null-pattern row with the combined count of infrequent patterns to preserve the total.
            patterns = batch.drop_columns("fingerprint").take(
                pa.array([*first_indices[is_frequent], None], pa.int64())
            )
            yield patterns.append_column(
                "records",
                pa.array(
                    [*counts[is_frequent], counts[~is_frequent].sum()], pa.int64()
                ),
            )

    patterns = records.select(verdicts.channel(), "features").withColumn(
        "fingerprint", F.xxhash64("*")
    )
    partial_counts = patterns.mapInArrow(
        count_patterns, "channel string, features array<double>, records bigint"
    )
    counts = materialize(
        partial_counts.groupBy("channel", "features").agg(
            F.sum("records").alias("records")
        ),
        "patterns",
    )
    total = counts.agg(F.sum("records")).scalar()
    return counts.filter(
        F.col("channel").isNotNull()
        & (F.col("records") >= total * (min_share - max_error))
    )


def reconcile_sinks(outbox: DataFrame, archive: DataFrame) -> DataFrame:
    """Count ``published`` messages and ``archived`` lines per protocol, service and verdict. Counts should match."""
    published = outbox.groupBy("message").agg(
        F.count("*").alias("published"), F.lit(0).alias("archived")
    )
    archived = archive.groupBy("archive_line").agg(
        F.lit(0).alias("published"), F.count("*").alias("archived")
    )
    return (
        published.withColumns(verdicts.parse_message_fields("message"))
        .unionByName(
            archived.withColumns(verdicts.parse_archive_line_fields("archive_line")),
            allowMissingColumns=True,
        )
        .groupBy(*layout.ROUTING_FIELDS, "verdict")
        .agg(F.sum("published").alias("published"), F.sum("archived").alias("archived"))
    )
