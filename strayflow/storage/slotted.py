"""Sinks for unbounded streams, indexed or partitioned by time so each batch reads only the relevant time range."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strayflow.functions.clock import DAY, HOUR, micros, window_start
from strayflow.operators.bounded import collect_bounded
from strayflow.operators.partitions import cached, estimate_partition_count
from strayflow.storage.folders import NumberedFolders
from strayflow.storage.paths import StoragePath
from strayflow.storage.tables import UpsertTable

_MAX_SLOTS_PER_BATCH = 1_000_000


def _slot(time_col: str, duration: timedelta) -> Column:
    return F.unix_micros(window_start(time_col, duration))


def _distinct_slots(df: DataFrame, slot: Column) -> list[int]:
    return collect_bounded(
        df.select(slot).distinct(), _MAX_SLOTS_PER_BATCH, "clock slots in one batch"
    )[0].to_pylist()


class DeduplicatedLog:
    """An append-only log that deduplicates by key across all batches, without streaming state.

    Duplicates must have the same ``time_col`` value. An index stores each batch's min and max timestamp per hour,
    so a new batch is compared only with the batches it overlaps. Files are sorted by the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        keys: Sequence[str],
        time_col: str,
    ) -> None:
        self._schema = schema
        self._keys = list(keys)
        self._time = time_col
        self._batches = NumberedFolders(spark, f"{location}/rows", "batch_id")
        self._index = StoragePath(spark, f"{location}/index")

    def read(self) -> DataFrame:
        return self._batches.read(self._schema).drop("batch_id")

    def append(self, df: DataFrame, stream_id: str, batch_id: int) -> None:
        """Append rows with new keys. ``df`` must already be deduplicated. Replayed batches are ignored."""
        self._batches.claim(stream_id)
        if self._batches.has(batch_id):
            return
        with cached(df):
            time_micros = F.unix_micros(self._time)
            hourly_df = df.groupBy(_slot(self._time, HOUR)).agg(
                F.min(time_micros), F.max(time_micros)
            )
            spans = list(
                zip(
                    *collect_bounded(
                        hourly_df, _MAX_SLOTS_PER_BATCH, "hours in one batch"
                    )
                    .to_pydict()
                    .values()
                )
            )
            overlapping_ids = sorted(
                {stored_id for span in spans for stored_id in self._overlapping(*span)}
            )
            new_df = self._unseen(df, overlapping_ids) if overlapping_ids else df
            for hour, min_micros, max_micros in spans:
                (
                    self._index / f"{hour}/{batch_id}_{min_micros}_{max_micros}"
                ).make_folder()
            sorted_df = new_df.select(df.columns).sortWithinPartitions(self._keys)
            self._batches.save(batch_id, sorted_df.write.format("parquet"))

    def _unseen(self, df: DataFrame, batch_ids: Sequence[int]) -> DataFrame:
        """Anti-join ``df`` against the given stored batches, which may be much larger than ``df``."""
        existing_keys_df = self._batches.read(self._schema, batch_ids).select(
            self._keys
        )
        num_partitions = estimate_partition_count(df, existing_keys_df)
        df, existing_keys_df = (
            side.repartition(num_partitions, *self._keys)
            for side in (df, existing_keys_df)
        )
        return df.join(existing_keys_df.hint("merge"), self._keys, "left_anti")

    def _overlapping(self, hour: int, min_micros: int, max_micros: int) -> list[int]:
        entries = (
            map(int, name.split("_")) for name in (self._index / str(hour)).names()
        )
        overlapping_ids = (
            batch_id
            for batch_id, start, end in entries
            if start <= max_micros and min_micros <= end
        )
        return list(filter(self._batches.has, overlapping_ids))


class SpanTable:
    """Extendable intervals from ``first_at`` to ``last_at``, partitioned into one ``UpsertTable`` per UTC end date."""

    def __init__(
        self, spark: SparkSession, location: str, schema: str, keys: Sequence[str]
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._keys = keys
        self._days = NumberedFolders(spark, f"{location}/days", "day")
        self._tables: dict[int, UpsertTable] = {}

    def claim(self, stream_id: str) -> None:
        self._days.claim(stream_id)

    def read(self) -> DataFrame:
        return self._read(self._days.numbers(), math.inf)

    def ending_since(self, cutoff_micros: int, before_version: int) -> DataFrame:
        """Read rows ending at or after the cutoff, prior to ``before_version`` (which may be partially written)."""
        days = [
            day for day in self._days.numbers() if day + micros(DAY) > cutoff_micros
        ]
        return self._read(days, before_version).filter(
            F.col("last_at") >= F.timestamp_micros(F.lit(cutoff_micros))
        )

    def upsert(self, df: DataFrame, version: int, delete_when: Column) -> None:
        """Upsert each row into its end date's partition and delete it from the earlier partitions it spans."""
        start_day = _slot("first_at", DAY)
        end_day = _slot("last_at", DAY)
        with cached(df):
            for day in _distinct_slots(
                df, F.explode(F.sequence(start_day, end_day, F.lit(micros(DAY))))
            ):
                overlapping_df = df.filter(F.lit(day).between(start_day, end_day))
                self._table(day).upsert(
                    overlapping_df, version, delete_when | (end_day != day)
                )

    def _read(self, days: Sequence[int], before_version: float) -> DataFrame:
        daily_dfs = [self._table(day).read(before_version) for day in days]
        return (
            reduce(DataFrame.union, daily_dfs)
            if daily_dfs
            else self._spark.createDataFrame([], self._schema).limit(0)
        )

    def _table(self, day: int) -> UpsertTable:
        if day not in self._tables:
            self._tables[day] = UpsertTable(
                self._spark, str(self._days.path(day)), self._schema, self._keys
            )
        return self._tables[day]
