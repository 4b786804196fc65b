"""Working folders under ``spark.checkpoint.dir``, which every executor can reach and which outlives them."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from strayflow.storage.paths import OwnedPath, StoragePath

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    root = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strayflow-"))
    return spark.sparkContext.getCheckpointDir()


def new_workspace(spark: SparkSession, purpose: str) -> OwnedPath:
    """Return a unique scratch path under the shared root."""
    return OwnedPath(StoragePath(spark, shared_root(spark)), f"strayflow-{purpose}")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, truncating its lineage to avoid recomputation."""
    location = str(new_workspace(df.sparkSession, purpose))
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
