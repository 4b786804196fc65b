"""DataFrame helpers for preparing corpus operator inputs and checkpointing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strayflow.functions.draws import uniform
from strayflow.operators.partitions import spread
from strayflow.storage.scratch import materialize, new_workspace

_OVERSAMPLING = 3
_LOW_RESOURCE_CONF = {
    # Delete shuffle files when the job ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The default Arrow batch of 10,000 rows is very large when each row is a document.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.filter(F.col("doc_id").isNotNull())


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id and replacing null text with an empty string."""
    return drop_null_ids(docs).select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def repartition_texts(docs: DataFrame) -> DataFrame:
    """Apply ``select_id_and_text`` and repartition if the input is too small to use all cores."""
    return spread(select_id_and_text(docs))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for reuse in ``body``. Spark does not eliminate common subexpressions inside lambdas."""
    return F.transform(F.array(value), body)[0]


def estimate_num_partitions(df: DataFrame, row_size: Column, target_size: int) -> int:
    """Return a partition count that keeps each partition's total ``row_size`` near ``target_size``.

    The result is at least the default parallelism, so every core gets a partition.
    """
    total_size = df.agg(F.sum(row_size)).first()[0] or 0
    return max(
        -(-total_size // target_size), df.sparkSession.sparkContext.defaultParallelism
    )


def sample_by_hash(
    df: DataFrame, key: str, sample_size: int, total_rows: int, seed: int = 0
) -> DataFrame:
    """Sample at most ``sample_size`` of ``total_rows`` rows by the hash of ``key``.

    Rows are prefiltered to a small multiple of the sample size. Otherwise every task would emit a full-size sample.
    """
    sample_key = uniform(seed, key)
    return (
        df.filter(sample_key * total_rows < _OVERSAMPLING * sample_size)
        .orderBy(sample_key)
        .limit(sample_size)
    )


@contextmanager
def _low_resource_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply Spark settings that reduce disk and memory usage."""
    original_conf = {name: spark.conf.get(name) for name in _LOW_RESOURCE_CONF}
    try:
        for name, value in _LOW_RESOURCE_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory so it survives executor loss."""
    with _low_resource_conf(df.sparkSession):
        return materialize(df, label)


class CheckpointStore:
    """Context manager that stores intermediate tables in a new shared checkpoint subdirectory, deleted on exit."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._folder = new_workspace(spark, label)
        self._tables = 0

    def __enter__(self) -> CheckpointStore:
        return self

    def __exit__(self, *_) -> None:
        self._folder.discard()

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back to truncate its lineage."""
        self._tables += 1
        path = str(self._folder / f"step-{self._tables}")
        with _low_resource_conf(df.sparkSession):
            df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
