"""Paths on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory accessed through the Hadoop FileSystem API with the session's config and credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.location.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def make_folder(self) -> StoragePath:
        self._files.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """List this directory's entry names, or [] if it is missing. Fetches in bulk to avoid a JVM call per entry."""
        if not self.exists():
            return []
        jvm = self.spark._jvm
        hadoop_paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(hadoop_paths).mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def content_size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def holds(self, prefix: str) -> bool:
        return any(name.startswith(prefix) for name in self.names())

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: StoragePath) -> None:
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")
        # If a concurrent writer created the target after the check, Hadoop has moved this directory inside it.
        nested_path = target / self._path.getName()
        if nested_path.exists():
            self._files.rename(nested_path._path, self._path)
            raise FileExistsError(f"{target} already exists")

    def publish(self, name: str, write_fn: Callable[[StoragePath], None]) -> OwnedPath:
        """Call ``write_fn`` on a hidden staging path in this directory, then atomically rename it to ``name``."""
        staging_path = OwnedPath(self.make_folder(), "_staging")
        try:
            write_fn(staging_path)
            staging_path.rename(self / name)
        except BaseException:
            staging_path.discard()
            raise
        return staging_path


class OwnedPath(StoragePath):
    """A path created by this process with a unique random name. Only owned paths can be deleted."""

    def __init__(self, parent: StoragePath, prefix: str) -> None:
        super().__init__(
            parent.spark, f"{parent.location.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        )

    def rename(self, target: StoragePath) -> None:
        super().rename(target)
        self.location, self._path = target.location, target._path

    def discard(self) -> None:
        self._files.delete(self._path, True)
