"""Chunked text exports for object stores, which support writing and listing objects but not renaming them.

Tasks upload each chunk directly to its final path, followed by an empty ``.done`` marker. A commit marker listing
the chunks is written last, and readers rely only on that. Objects are never overwritten, moved or deleted.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import suppress
from itertools import accumulate, groupby
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strayflow.operators.bounded import collect_bounded
from strayflow.sinks.text import DEFAULT_CHUNK_LINES

MAX_CHUNKS = 1_000_000
_MIN_HASH_BUCKETS = 8
_COMMIT_MARKER_PATTERN = re.compile(r"_COMMITTED-(\d+)\.json")
_CHUNK_MARKER_PATTERN = re.compile(r"(chunk-(\d+)-\w+\.txt)\.done")


class Chunk(NamedTuple):
    number: int
    name: str
    lines: int


class ChunkedExport:
    """An export called ``name`` in ``bucket``: an ``s3://``, ``gs://`` or ``hdfs://`` URI, or a shared folder."""

    def __init__(self, bucket: str, name: str) -> None:
        bucket = bucket if urlparse(bucket).scheme else os.path.abspath(bucket)
        self._location = f"{bucket.rstrip('/')}/{name}"
        self._files, root = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", bucket))
        if self._files.get_file_info(root).type != fs.FileType.Directory:
            raise FileNotFoundError(f"the bucket {bucket} does not exist")
        self._root = f"{root.rstrip('/')}/{name}"

    def upload(
        self,
        lines: DataFrame,
        chunk_lines: int = DEFAULT_CHUNK_LINES,
        max_chunks: int | None = None,
    ) -> list[Chunk] | None:
        """Upload missing chunks of ``line``, up to ``max_chunks``. Return all chunks, or None if any are still missing.

        Lines are assigned to chunks by ``line_id`` alone, and object paths include a digest of the input. A restart
        therefore reuses every completed chunk and never picks up one written from different input.
        """
        if chunk_lines < 1:
            raise ValueError(f"a chunk must hold at least one line, not {chunk_lines}")
        chunked_df, chunk_sizes, folder = _plan_chunks(lines, chunk_lines)
        missing_chunks = sorted(
            set(range(len(chunk_sizes))) - set(self._finished(folder))
        )[:max_chunks]
        filesystem = self._files
        target_dir = f"{self._root}/{folder}"

        def upload_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for number, segments in groupby(
                _pieces(batches), key=lambda segment: segment[0]
            ):
                path = f"{target_dir}/chunk-{number:06d}-{uuid.uuid4().hex}.txt"
                with filesystem.open_output_stream(path) as stream:
                    for _, content in segments:
                        stream.write(content)
                filesystem.open_output_stream(f"{path}.done").close()
                yield pa.record_batch({"chunk": [number]})

        if missing_chunks:
            filesystem.create_dir(target_dir)
            pending_df = chunked_df.filter(
                f"chunk IN ({', '.join(map(str, missing_chunks))})"
            )
            pending_df.mapInArrow(upload_partition, "chunk long").write.format(
                "noop"
            ).mode("append").save()
        chunk_names = self._finished(folder)
        if len(chunk_names) < len(chunk_sizes):
            return None
        return [
            Chunk(number, chunk_names[number], size)
            for number, size in enumerate(chunk_sizes)
        ]

    def commit(self, chunks: list[Chunk]) -> None:
        """Write a commit marker listing exactly these chunks. No-op if they match the current commit."""
        if chunks != self.chunks():
            self._files.create_dir(self._root)
            with self._files.open_output_stream(
                self._marker(max(self._markers(), default=-1) + 1)
            ) as stream:
                stream.write(
                    json.dumps([chunk._asdict() for chunk in chunks], indent=1).encode()
                )

    def chunks(self) -> list[Chunk] | None:
        """Return the chunks listed in the latest complete commit marker, or None before the first commit."""
        for number in sorted(self._markers(), reverse=True):
            with self._files.open_input_stream(
                self._marker(number)
            ) as stream, suppress(json.JSONDecodeError):
                return [Chunk(**entry) for entry in json.loads(stream.read())]
        return None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the committed chunks into a ``line`` column. The result is empty before the first commit."""
        paths = [f"{self._location}/{chunk.name}" for chunk in self.chunks() or ()]
        return spark.read.schema("line string").text(paths, lineSep="\n")

    def _finished(self, folder: str) -> dict[int, str]:
        done_markers = filter(
            None,
            map(_CHUNK_MARKER_PATTERN.fullmatch, self._names(f"{self._root}/{folder}")),
        )
        return {int(marker[2]): f"{folder}/{marker[1]}" for marker in done_markers}

    def _markers(self) -> list[int]:
        return [
            int(marker[1])
            for marker in map(_COMMIT_MARKER_PATTERN.fullmatch, self._names(self._root))
            if marker
        ]

    def _marker(self, number: int) -> str:
        return f"{self._root}/_COMMITTED-{number}.json"

    def _names(self, folder: str) -> list[str]:
        entries = self._files.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
        return sorted(entry.base_name for entry in entries)


def _plan_chunks(
    lines: DataFrame, chunk_lines: int
) -> tuple[DataFrame, list[int], str]:
    """Return ``chunk`` and ``line`` rows sorted within partitions, the chunk sizes, and a digest-based folder name.

    Lines are hashed into buckets that usually fit in one chunk, and each bucket is split every ``chunk_lines`` lines.
    """
    num_buckets = max(_MIN_HASH_BUCKETS, 11 * lines.count() // (10 * chunk_lines) + 1)
    hashed_df = lines.withColumn(
        "share", F.pmod(F.xxhash64("line_id"), F.lit(num_buckets)).cast("int")
    )
    stats_df = hashed_df.groupBy("share").agg(
        F.count("*").alias("lines"), F.bit_xor(F.xxhash64("line_id", "line"))
    )
    bucket_stats = (
        collect_bounded(stats_df, MAX_CHUNKS, "chunks").sort_by("share").to_pydict()
    )
    bucket_chunk_sizes = [[] for _ in range(num_buckets)]
    for bucket_id, size in zip(bucket_stats["share"], bucket_stats["lines"]):
        bucket_chunk_sizes[bucket_id] = [
            min(chunk_lines, size - start) for start in range(0, size, chunk_lines)
        ]
    first_chunk = F.get(
        F.lit(np.array([0, *accumulate(map(len, bucket_chunk_sizes))])), "share"
    )
    row_index = (
        F.row_number().over(Window.partitionBy("share").orderBy("line_id", "line")) - 1
    )
    chunk = (first_chunk + F.floor(row_index / chunk_lines)).alias("chunk")
    chunked_df = hashed_df.repartition(num_buckets, "share").select(chunk, "line")
    digest = hashlib.sha256(
        json.dumps([chunk_lines, num_buckets, *bucket_stats.values()]).encode()
    ).hexdigest()[:16]
    return (
        chunked_df,
        [size for sizes in bucket_chunk_sizes for size in sizes],
        f"chunks-{digest}",
    )


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Buffer]]:
    """Yield the chunk number and text of each run of consecutive lines that belong to the same chunk."""
    for batch in batches:
        runs = pc.run_end_encode(batch["chunk"])
        terminated_lines = pc.binary_join_element_wise(batch["line"], "\n", "")
        texts = pc.binary_join(
            pa.ListArray.from_arrays(np.append(0, runs.run_ends), terminated_lines), ""
        )
        yield from zip(runs.values.to_pylist(), (text.as_buffer() for text in texts))
