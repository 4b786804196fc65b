"""Export data for downstream jobs: training sets, record files and message feeds."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strayflow.functions.draws import uniform_integer
from strayflow.functions.text import strip, format_dense_vector
from strayflow.operators.augment import augment_lines, format_records
from strayflow.operators.features import is_complete, with_features
from strayflow.operators.parsing import (
    RECORD_ERROR_COLUMNS,
    diagnose_records,
    validate_records,
)
from strayflow.operators.partitions import cached, spread
from strayflow.operators.sampling import resample
from strayflow.sinks.objects import ChunkedExport
from strayflow.sinks.screened import outcome, write_with_quarantine
from strayflow.sinks.text import DEFAULT_CHUNK_LINES, export_chunks
from strayflow.sources.brokers import Broker, to_outgoing
from strayflow.sources.training import TrainingFolder
from strayflow.storage.paths import StoragePath
from strayflow.storage.tables import replace_table

_log = logging.getLogger(__name__)


class ExportResult(NamedTuple):
    """An export's chunk directory, exported lines and quarantined rows."""

    chunks: str
    lines: DataFrame
    quarantined: DataFrame


def quarantine_incomplete(history: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine connections with missing or non-finite features; return the rest with a ``features`` column."""
    replace_table(history.filter(~is_complete(history)), quarantine_path)
    return with_features(history)


def deliver_training_set(
    history: DataFrame, training_folder: TrainingFolder, quarantine_path: str
) -> int:
    """Write complete connections to the training folder as vector files and return the delivery number."""
    vectors = quarantine_incomplete(history, quarantine_path)
    return training_folder.deliver(
        vectors.select(format_dense_vector(F.col("features")).alias("line"))
    )


def export_connections(
    history: DataFrame,
    output_path: str,
    key_col: str = "record_id",
    chunk_lines: int = DEFAULT_CHUNK_LINES,
    with_ids: bool = False,
) -> ExportResult:
    """Export typed connections as headerless record lines. ``with_ids`` also writes a table including ``key_col``."""
    return _export(
        format_records(history),
        [key_col] * with_ids,
        [key_col, "reason"],
        output_path,
        chunk_lines,
    )


def export_augmented(
    lines: DataFrame,
    output_path: str,
    factor: int,
    seed: int,
    chunk_lines: int = DEFAULT_CHUNK_LINES,
    with_ids: bool = False,
) -> ExportResult:
    """Export ``factor`` perturbed copies of each well-formed record ``line``, keyed by ``line_id``.

    ``with_ids`` also writes the copies to a table with their source IDs.
    """
    id_cols = ["line_id", "copy_no"] * with_ids
    quarantine_cols = ["line_id", *RECORD_ERROR_COLUMNS]
    return _export(
        augment_lines(spread(lines), factor, seed),
        id_cols,
        quarantine_cols,
        output_path,
        chunk_lines,
    )


def upload_records(
    lines: DataFrame,
    target: ChunkedExport,
    quarantine_path: str,
    chunk_lines: int = DEFAULT_CHUNK_LINES,
    max_chunks: int | None = None,
) -> None:
    """Trim and upload each well-formed record ``line`` to an object store; quarantine malformed records.

    If ``max_chunks`` is set, stop after uploading that many chunks without committing. A later run resumes the upload.
    """
    validated_df = validate_records(
        lines.select("line_id", "line"), "line", fields=()
    ).withColumn("line", strip("line"))
    _upload(
        diagnose_records(validated_df), target, quarantine_path, chunk_lines, max_chunks
    )


def upload_augmented(
    lines: DataFrame,
    target: ChunkedExport,
    quarantine_path: str,
    factor: int,
    seed: int,
    chunk_lines: int = DEFAULT_CHUNK_LINES,
) -> None:
    """Like ``upload_records``, but upload ``factor`` perturbed copies of each record."""
    _upload(
        augment_lines(spread(lines), factor, seed),
        target,
        quarantine_path,
        chunk_lines,
        None,
    )


def _upload(
    validated_df: DataFrame,
    target: ChunkedExport,
    quarantine_path: str,
    chunk_lines: int,
    max_chunks: int | None,
) -> None:
    with cached(
        validated_df.select("line_id", "line", "well_formed", *RECORD_ERROR_COLUMNS)
    ) as df:
        chunks = target.upload(df.filter("well_formed"), chunk_lines, max_chunks)
        if max_chunks is None:
            quarantined_df = replace_table(
                df.filter("NOT well_formed").select("line_id", *RECORD_ERROR_COLUMNS),
                quarantine_path,
            )
            _log.info(
                "uploaded %d chunks; set aside %d rows",
                len(chunks),
                quarantined_df.count(),
            )
            target.commit(chunks)


def send_records(lines: DataFrame, broker: Broker, topic: str) -> None:
    """Send each line to a topic, using its file name as the message key."""
    broker.send(to_outgoing(lines, topic, "line_id", F.col("file_name")))


def send_resampled_records(
    lines: DataFrame,
    broker: Broker,
    topic: str,
    num_messages: int,
    num_producers: int,
    seed: int,
) -> None:
    """Send ``num_messages`` lines sampled with replacement, with keys drawn uniformly from 1 to ``num_producers``."""
    if num_producers < 1:
        raise ValueError(f"a feed needs at least one producer, not {num_producers}")
    producer_key = (
        uniform_integer(num_producers, seed, "draw_no", F.lit("producer")) + 1
    )
    broker.send(
        to_outgoing(
            resample(lines, "line_id", num_messages, seed),
            topic,
            "draw_no",
            producer_key,
        )
    )


def _export(
    validated_df: DataFrame,
    id_cols: list[str],
    quarantine_cols: list[str],
    output_path: str,
    chunk_lines: int,
) -> ExportResult:
    if id_cols:
        lines, quarantined_df = write_with_quarantine(
            validated_df, f"{output_path}/lines", [*id_cols, "line"], quarantine_cols
        )
        chunks_path = export_chunks(lines, f"{output_path}/chunks", chunk_lines)
    else:
        # Write the chunks and the quarantined rows (as JSON Lines) in a single pass, partitioned by outcome.
        line = (
            F.when(F.col("well_formed"), F.col("line"))
            .otherwise(F.to_json(F.struct(*quarantine_cols)))
            .alias("line")
        )
        export_path = export_chunks(
            validated_df.select(line, outcome()),
            f"{output_path}/chunks",
            chunk_lines,
            ["outcome"],
        )
        chunks_path, quarantine_path = (
            str(
                StoragePath(
                    validated_df.sparkSession, f"{export_path}/outcome={name}"
                ).make_folder()
            )
            for name in ("accepted", "quarantined")
        )
        lines = validated_df.sparkSession.read.schema("line string").text(chunks_path)
        quarantined_df = validated_df.sparkSession.read.json(
            quarantine_path, validated_df.select(quarantine_cols).schema
        )
    _log.info("exported to %s; set aside %d rows", chunks_path, quarantined_df.count())
    return ExportResult(chunks_path, lines, quarantined_df)
