"""Deduplicate redelivered messages across batches and restarts."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strayflow.functions.clock import interval


def deduplicate_stream(
    messages_df: DataFrame, watermark_delay: timedelta | None = None
) -> DataFrame:
    """Deduplicate by ``message_id``. State is kept indefinitely, or for ``watermark_delay`` after ``received_at``."""
    batch_deduped_df = deduplicate_within_batches(messages_df)
    if watermark_delay is None:
        return batch_deduped_df.dropDuplicates(["message_id"])
    return batch_deduped_df.withWatermark(
        "received_at", interval(watermark_delay)
    ).dropDuplicatesWithinWatermark(["message_id"])


def deduplicate_within_batches(messages_df: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id`` within each Arrow batch.

    Streaming deduplication has no map-side combine, so a message that a broker keeps redelivering
    would otherwise cause skew, with every duplicate shuffled to the same task.
    """

    def is_first_in_batch(message_ids):
        mask = np.zeros(len(message_ids), bool)
        mask[np.unique(message_ids.to_numpy(), return_index=True)[1]] = True
        return pa.array(mask)

    return messages_df.filter(
        F.arrow_udf(is_first_in_batch, "boolean").asNondeterministic()("message_id")
    )
