"""Numbered, write-once folders that store sink batches or table versions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from strayflow.storage.paths import OwnedPath, StoragePath

_STREAM_OWNER_FILE = "_stream"


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


class CheckpointMismatchError(RuntimeError):
    """A stream was pointed at outputs that a stream with another checkpoint has written."""

    def __init__(self, location: str) -> None:
        super().__init__(
            f"{location} was written under another checkpoint; restore that or use a new folder"
        )


class NumberedFolders:
    """Folders named ``<column>=<number>``. Each is published atomically, so any reader can safely scan them."""

    def __init__(self, spark: SparkSession, location: str, partition_col: str) -> None:
        self.root = StoragePath(spark, location)
        self._column = partition_col
        self._owner: str | None = None

    def claim(self, stream_id: str) -> None:
        """Reserve these folders for one stream, or fail if they belong to another.

        Batch ids reset with each new checkpoint, so a second stream would treat its batches as already written.
        """
        if self._owner is None:
            marker = self.root / _STREAM_OWNER_FILE
            if not marker.exists():
                self.root.publish(
                    _STREAM_OWNER_FILE,
                    lambda file: file.write_bytes(stream_id.encode()),
                )
            self._owner = marker.read_bytes().decode()
        if self._owner != stream_id:
            raise CheckpointMismatchError(str(self.root))

    def path(self, number: int) -> StoragePath:
        return self.root / self._name(number)

    def has(self, number: int) -> bool:
        return self.path(number).exists()

    def numbers(self) -> list[int]:
        """Return the published folder numbers in ascending order."""
        parts = (name.partition("=") for name in self.root.names())
        return sorted(
            int(number) for column, _, number in parts if column == self._column
        )

    def next_number(self, start: int = 0) -> int:
        return max(self.numbers(), default=start - 1) + 1

    def publish(
        self, number: int, write_fn: Callable[[StoragePath], None]
    ) -> OwnedPath:
        """Write a folder with ``write_fn``, then publish it atomically. Fails if the number already exists."""
        return self.root.publish(self._name(number), write_fn)

    def save(self, number: int, writer: DataFrameWriter) -> OwnedPath:
        """Publish the output of a configured ``DataFrameWriter``."""
        return self.publish(number, lambda folder: writer.save(str(folder)))

    def read(
        self,
        schema: StructType | str,
        numbers: Sequence[int] | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Read the given folders (all by default), with the folder number as a partition column."""
        spark = self.root.spark
        schema = StructType([*as_schema(schema), StructField(self._column, LongType())])
        if numbers is None:
            locations = [str(self.root)] if self.root.holds(f"{self._column}=") else []
        else:
            locations = [str(self.path(number)) for number in numbers]
        if not locations:
            return spark.createDataFrame([], schema).limit(0)
        df = spark.read.load(locations, file_format, schema, basePath=str(self.root))
        return df.select(schema.names)

    def _name(self, number: int) -> str:
        return f"{self._column}={number}"
