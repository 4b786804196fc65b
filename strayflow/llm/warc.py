"""Parse and build WARC 1.1 records (ISO 28500), and read and write archives with one ``record`` per DataFrame row."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Headers = list[tuple[str, str]]
_BLANK_LINE = b"\r\n\r\n"
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n|\Z")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_LINE_BREAK = re.compile(r"[\r\n]+")
_LENGTH = re.compile(r"[0-9]{1,18}")


class MalformedRecord(ValueError):
    """Raised when a record cannot be parsed. The message is the error code."""


def split_message(content: bytes) -> tuple[str, Headers, bytes]:
    """Split a WARC record or HTTP message into its start line, ordered headers and body."""
    header_end = _END_OF_HEAD.search(content)
    start_line, *lines = _LINE_BREAK.split(
        _FOLDED_LINE.sub(" ", content[: header_end.start()].decode("utf-8", "replace"))
    )
    fields = (line.partition(":") for line in lines)
    return (
        start_line,
        [(name.strip(), value.strip()) for name, colon, value in fields if colon],
        content[header_end.end() :],
    )


def header(headers: Headers, name: str) -> str | None:
    """Return the value of the first header matching ``name`` (case-insensitive), or None."""
    name = name.lower()
    return next((value for key, value in headers if key.lower() == name), None)


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def matches_digest(declared: str | None, content: bytes) -> bool | None:
    """Verify ``content`` against a base32 or hex ``algorithm:value`` digest. Return None if missing or unsupported."""
    algorithm, _, value = (declared or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


@dataclass(frozen=True)
class WarcRecord:
    headers: Headers
    block: bytes

    @staticmethod
    def build(fields: dict[str, str | None], block: bytes) -> WarcRecord:
        """Build a record from ``fields``, omitting None values and adding the block digest and content length."""
        fields = fields | {
            "WARC-Block-Digest": digest(block),
            "Content-Length": str(len(block)),
        }
        headers = [
            (name, _LINE_BREAK.sub(" ", value))
            for name, value in fields.items()
            if value is not None
        ]
        return WarcRecord(headers, block)

    @staticmethod
    def parse(content: bytes) -> WarcRecord:
        version, headers, body = split_message(content)
        length = _parse_content_length(version, headers)
        if length is None:
            raise MalformedRecord("not_a_record")
        if len(body) < length:
            raise MalformedRecord("cut_short")
        return WarcRecord(headers, body[:length])

    def __getitem__(self, name: str) -> str | None:
        return header(self.headers, name)

    def __bytes__(self) -> bytes:
        header_text = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in self.headers)]
        )
        return b"".join([header_text.encode(), _BLANK_LINE, self.block, _BLANK_LINE])


def _parse_content_length(version: str, headers: Headers) -> int | None:
    length = header(headers, "Content-Length") or ""
    return (
        int(length)
        if version.startswith("WARC/") and _LENGTH.fullmatch(length)
        else None
    )


def write_archives(
    records: DataFrame, output_dir: str, records_per_file: int = 100_000
) -> None:
    """Write non-null ``record`` values to a new directory, one gzip member per record, as WARC indexes expect.

    Files are committed by Spark's text writer, which appends a line separator to each row. A NUL separator replaces
    the last byte of each member: the most significant byte of the uncompressed size, which is zero below 16 MiB.
    Larger records are followed by an empty member so that the last byte is still zero.
    """

    def compress(column: pa.Array) -> pa.Array:
        members = (gzip.compress(record, 6, mtime=0) for record in column.to_pylist())
        padded_members = (
            member + gzip.compress(b"", mtime=0) if member[-1] else member
            for member in members
        )
        return pa.array([member[:-1] for member in padded_members], pa.binary())

    compressed_df = (
        records.select("record")
        .dropna()
        .select(F.arrow_udf(compress, "binary")("record").cast("string"))
    )
    compressed_df.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, compression="none", lineSep="\0"
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC archives into a DataFrame with ``file`` and ``record`` columns.

    Each task loads a whole raw file, which Spark limits to 2 GB, and decompresses one record at a time. Unparseable
    bytes in corrupt files are also emitted as rows, so that downstream steps can report them.
    """

    def split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                for records in _batch_records(_iter_records(content.as_buffer())):
                    yield pa.record_batch(
                        {"file": pa.repeat(file_path, len(records)), "record": records}
                    )

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(split_archives, "file string, record binary")


def _batch_records(
    records: Iterable[bytes], max_bytes: int = 4 << 20
) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record)
        if batch_bytes >= max_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _iter_records(content: pa.Buffer) -> Iterator[bytes]:
    stream = io.BufferedReader(pa.BufferReader(content))
    stream = (
        gzip.GzipFile(fileobj=stream)
        if stream.peek(2).startswith(b"\x1f\x8b")
        else stream
    )
    buffer = bytearray()
    try:
        for line in stream:
            if line.startswith(b"WARC/") and buffer:
                yield bytes(buffer)
                buffer.clear()
            if buffer or line.strip():
                buffer += line
            if buffer and not line.strip():
                remaining = _parse_content_length(*split_message(buffer)[:2]) or 0
                while remaining and (chunk := stream.read(min(remaining, 1 << 20))):
                    buffer += chunk
                    remaining -= len(chunk)
                yield bytes(buffer if remaining else buffer + _BLANK_LINE)
                buffer.clear()
    except (EOFError, OSError, zlib.error):
        yield bytes(buffer)
    else:
        if buffer:
            yield bytes(buffer)
