"""Identify the streaming query that a micro-batch belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stream_id(batch_df: DataFrame) -> str:
    """Return the ID of the query processing ``batch_df``. It is stable across restarts from the same checkpoint."""
    return batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
