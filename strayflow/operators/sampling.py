"""Sampling with replacement. Results are deterministic for a given seed, regardless of input order or partitioning."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strayflow.functions.draws import poisson_quantile, uniform, uniform_integer
from strayflow.operators.bounded import collect_bounded, create_local_df

_ROWS_PER_BUCKET = 250_000
_MIN_BUCKETS = 256
_MAX_BUCKETS = 1 << 20
_DRAWS_PER_TASK = 10_000_000


def resample(df: DataFrame, key: str, num_draws: int, seed: int) -> DataFrame:
    """Sample exactly ``num_draws`` rows independently and uniformly, adding a zero-based ``draw_no``.

    ``key`` must be a unique column. Each draw is hashed to a row index and joined to that row. Both sides
    are uniformly distributed, so the join has no hot key.
    """
    spark, row_count = df.sparkSession, df.count()
    if num_draws < 0 or (num_draws > 0 and row_count == 0):
        raise ValueError(f"cannot make {num_draws} draws from {row_count} rows")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_draws // _DRAWS_PER_TASK
    )
    draws_df = spark.range(0, num_draws, numPartitions=num_partitions).select(
        F.col("id").alias("draw_no"),
        uniform_integer(max(row_count, 1), seed, "id").alias("_row_no"),
    )
    return draws_df.join(
        _with_row_index(df, key, row_count).hint("merge"), "_row_no"
    ).drop("_row_no")


def resample_at_rate(df: DataFrame, key: str, rate: float, seed: int) -> DataFrame:
    """Repeat each row a Poisson(``rate``) number of times, numbering the copies in ``copy_no``. Needs no shuffle."""
    draws_df = df.withColumn("_draw", uniform(seed, key))
    copies = F.array_repeat(F.lit(True), poisson_quantile(rate, F.col("_draw")))
    return draws_df.select("*", F.posexplode(copies).alias("copy_no", "_copy")).drop(
        "_draw", "_copy"
    )


def _with_row_index(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Add a contiguous zero-based row index without a global sort.

    Rows are hashed into buckets, and the bucket count depends only on the row count. A row's index is its rank
    within its bucket plus the total size of the preceding buckets.
    """
    num_buckets = min(max(row_count // _ROWS_PER_BUCKET, _MIN_BUCKETS), _MAX_BUCKETS)
    bucketed_df = df.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(num_buckets)))
    sizes = collect_bounded(
        bucketed_df.groupBy("_bucket").count(), num_buckets, "buckets"
    ).sort_by("_bucket")
    buckets, counts = (column.to_numpy() for column in sizes.columns)
    offsets = create_local_df(
        df.sparkSession,
        "_bucket bigint, _offset bigint",
        [buckets, np.cumsum(counts) - counts],
    )
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(key))
    indexed_df = bucketed_df.join(F.broadcast(offsets), "_bucket").withColumn(
        "_row_no", F.col("_offset") + rank - 1
    )
    return indexed_df.drop("_bucket", "_offset")
