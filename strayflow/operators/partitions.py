"""Helpers for caching and partitioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory and on disk within the block. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def spread(df: DataFrame, tasks_per_core: float = 0.5) -> DataFrame:
    """Repartition a small input across all cores before an expensive computation.

    An input with more than ``tasks_per_core`` partitions per core, which includes any large input, is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > tasks_per_core * num_cores
        else df.repartition(num_cores)
    )


def estimate_partition_count(*dfs: DataFrame) -> int:
    """Estimate how many partitions are needed for each to fit in memory, with a minimum of one per core.

    Assumes narrow rows. Uses row counts because compressed size poorly predicts the memory needed to sort or group.
    """
    row_count = sum(df.count() for df in dfs)
    return max(
        -(-row_count // ROWS_PER_TASK),
        dfs[0].sparkSession.sparkContext.defaultParallelism,
    )
