"""Versioned Parquet tables with atomic commits, so readers never see a partial write."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from strayflow.operators.partitions import estimate_partition_count
from strayflow.storage.folders import NumberedFolders, as_schema
from strayflow.storage.paths import OwnedPath


def table_versions(spark: SparkSession, location: str) -> NumberedFolders:
    """Return a table's versions, stored in a hidden directory so Spark does not read them all as one table."""
    return NumberedFolders(spark, f"{location}/_versions", "version")


def replace_table(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the table's contents by writing ``df`` as a new version, then read that version back."""
    versions = table_versions(df.sparkSession, location)
    version_path = versions.save(
        versions.next_number(), df.write.format("parquet").partitionBy(*partition_by)
    )
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(str(version_path))
        .select(df.columns)
    )


def current_version(spark: SparkSession, location: str) -> str:
    """Return the path of a table's latest version, or ``location`` itself if the table is unversioned."""
    versions = table_versions(spark, location)
    version_numbers = versions.numbers()
    return str(versions.path(version_numbers[-1])) if version_numbers else location


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest version of a table written by ``replace_table``, or plain Parquet files."""
    return spark.read.parquet(current_version(spark, location))


def drain(batch_df: DataFrame) -> None:
    """Write an already stored micro-batch to the noop sink. Stateful operators commit only when it is consumed."""
    batch_df.write.format("noop").mode("append").save()


class UpsertTable:
    """A merge-on-read table with one row per key. Upsert cost scales with the changes, not the table size.

    Each upsert writes its changed rows to a versioned directory. Reads merge the changes with the latest snapshot,
    and every ``snapshot_every`` upserts the table is compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        keys: Sequence[str],
        snapshot_every: int = 20,
    ) -> None:
        self._schema = as_schema(schema)
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        self._changes = NumberedFolders(spark, f"{location}/changes", "version")
        self._snapshots = NumberedFolders(spark, f"{location}/snapshots", "version")
        self._written: list[tuple[int, OwnedPath]] = []

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current rows. Pass the latest version as ``before`` to read the state preceding it."""
        return self._state(*self._live_versions(before))

    def claim(self, stream_id: str) -> None:
        """Reserve the table for the stream whose batch IDs are used as its version numbers."""
        self._changes.claim(stream_id)

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        delete_when: Column | None = None,
    ) -> None:
        """Upsert ``df``, which must have at most one row per key. Rows matching ``delete_when`` delete their key.

        Streaming jobs pass their batch ID as ``version``. Versions at or below the latest one are
        ignored, which makes batch replays idempotent.
        """
        snapshot_versions, change_versions = self._live_versions()
        latest_version = max(snapshot_versions + change_versions, default=-1)
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            drain(df)
            return
        is_deleted = F.lit(False) if delete_when is None else delete_when
        self._save(
            self._changes,
            version,
            df.select(*self._schema.names, is_deleted.alias("_deleted")),
        )
        if len(change_versions) + 1 >= self._snapshot_every:
            self.compact()

    def compact(self) -> None:
        """Merge all changes into a new snapshot so that reads avoid a shuffle."""
        snapshot_versions, change_versions = self._live_versions()
        if len(snapshot_versions + change_versions) > 1:
            self._save(
                self._snapshots,
                change_versions[-1],
                self._state(snapshot_versions, change_versions),
            )
            self._discard_own_versions(before=max(snapshot_versions, default=-1))

    def _live_versions(self, before: float = math.inf) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version, if any, and the change versions that follow it."""
        snapshot_versions = [v for v in self._snapshots.numbers() if v < before][-1:]
        return snapshot_versions, [
            v
            for v in self._changes.numbers()
            if max(snapshot_versions, default=-1) < v < before
        ]

    def _state(
        self, snapshot_versions: list[int], change_versions: list[int]
    ) -> DataFrame:
        base_df = self._snapshots.read(self._schema, snapshot_versions).drop("version")
        if not change_versions:
            return base_df
        delta_df = self._changes.read(
            StructType([*self._schema, StructField("_deleted", BooleanType())]),
            change_versions,
        )
        if len(change_versions) > 1:
            # Repartition first: otherwise each task sorts its entire scan, and small files can hold very many rows.
            delta_df = delta_df.repartition(
                estimate_partition_count(delta_df), *self._keys
            )
            newest_first = Window.partitionBy(self._keys).orderBy(F.desc("version"))
            delta_df = delta_df.withColumn(
                "_age", F.row_number().over(newest_first)
            ).filter("_age = 1")
        upserted_df = delta_df.filter(~F.col("_deleted")).select(self._schema.names)
        if not snapshot_versions:
            return upserted_df
        unchanged_df = base_df.join(
            delta_df,
            [base_df[key].eqNullSafe(delta_df[key]) for key in self._keys],
            "left_anti",
        )
        return unchanged_df.unionByName(upserted_df)

    def _save(self, folders: NumberedFolders, version: int, df: DataFrame) -> None:
        self._written.append(
            (version, folders.save(version, df.write.format("parquet")))
        )

    def _discard_own_versions(self, before: int) -> None:
        """Delete versions this instance wrote before the previous snapshot, which is retained for active readers."""
        while self._written and self._written[0][0] < before:
            self._written.pop(0)[1].discard()
