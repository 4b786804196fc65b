"""Batch and streaming readers for text files and Parquet tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from strayflow.operators.bounded import lookup_join
from strayflow.storage.paths import StoragePath
from strayflow.storage.scratch import materialize

_BATCH_BYTES_PER_CORE = 128 << 20


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read headerless, optionally compressed text files as ``line_id``, ``file_name`` and ``line``.

    ``line_id`` is a zero-based index across all files, ordered by path. It does not depend on how Spark
    splits the files, so seeded jobs that key on it are reproducible. The lines are first materialized to
    shared storage so that both numbering passes see the same splits.
    """
    raw_df = spark.read.text(location).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_name").alias("file_name"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    lines = materialize(raw_df, "lines")
    # One row per file split, so this table scales with the number of Spark tasks.
    splits = lines.groupBy("_path", "_split").agg(
        F.count("*").alias("size"), F.min("_row").alias("first")
    )
    running_total = F.sum("size").over(
        Window.orderBy("_path", "_split").rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = splits.select(
        "_path",
        "_split",
        (running_total - F.col("size") - F.col("first")).alias("_shift"),
    )
    joined_df = lookup_join(lines, offsets, ["_path", "_split"], "inner", "_row")
    return joined_df.select(
        (F.col("_row") + F.col("_shift")).alias("line_id"), "file_name", "line"
    )


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader for files of any age. Moved files keep their old mtime, so Spark would otherwise skip them."""
    return spark.readStream.option("maxFileAge", "36500d").option(
        "recursiveFileLookup", True
    )


def default_batch_bytes(spark: SparkSession) -> int:
    """Return the default micro-batch size in bytes: about one file split per core."""
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def stream_table(
    spark: SparkSession, location: str, schema: str, batch_bytes: float | None = None
) -> DataFrame:
    """Stream a single Parquet file, or a folder tree that receives new Parquet files.

    A backlog is split into micro-batches of ``batch_bytes``. Pass ``math.inf`` to read all available files at once.
    """
    reader = file_stream_reader(spark).schema(schema)
    if batch_bytes != math.inf:
        reader.option("maxBytesPerTrigger", batch_bytes or default_batch_bytes(spark))
    if StoragePath(spark, location).is_file():
        # The file stream source requires a folder or a glob, so wrap a single file name in a glob.
        folder, separator, file_name = location.rpartition("/")
        location = f"{folder}{separator}{{{file_name}}}"
    return reader.parquet(location)
