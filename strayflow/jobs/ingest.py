"""Ingest raw lines into typed tables and quarantine malformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strayflow import layout
from strayflow.operators.parsing import (
    RECORD_ERROR_COLUMNS,
    VECTOR_ERROR_COLUMNS,
    diagnose_records,
    diagnose_vectors,
    validate_records,
    validate_vectors,
)
from strayflow.sinks.screened import (
    ValidationResult,
    fail_on_malformed,
    write_with_quarantine,
)
from strayflow.storage.tables import replace_table


def load_connections(
    lines: DataFrame, output_path: str, strict: bool = False
) -> ValidationResult:
    """Parse each capture file ``line`` into a typed connection record, preserving the other input columns."""
    passthrough_cols = [name for name in lines.columns if name != "line"]
    accepted_cols = [*passthrough_cols, *layout.LABELLED_FIELDS]
    quarantine_cols = [*passthrough_cols, *RECORD_ERROR_COLUMNS]
    validated_df = diagnose_records(validate_records(lines, "line"))
    return write_with_quarantine(
        validated_df, output_path, accepted_cols, quarantine_cols, strict
    )


def load_vectors(
    lines: DataFrame,
    output_path: str,
    dimensions: int = layout.DIMENSIONS,
    strict: bool = False,
) -> ValidationResult:
    """Parse each dense or sparse vector ``line`` into dense ``features``, preserving the other input columns."""
    passthrough_cols = [name for name in lines.columns if name != "line"]
    accepted_cols = [*passthrough_cols, "features"]
    quarantine_cols = [*passthrough_cols, *VECTOR_ERROR_COLUMNS]
    validated_df = diagnose_vectors(
        validate_vectors(lines, "line", dimensions), dimensions
    )
    return write_with_quarantine(
        validated_df, output_path, accepted_cols, quarantine_cols, strict
    )


def quarantine_records(
    messages: DataFrame, lines: DataFrame, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Write malformed payloads and file lines to one deduplicated quarantine table; with ``strict``, fail instead."""
    raw_df = messages.selectExpr(
        "'stream' AS source", "message_id AS source_id", "payload AS text"
    ).union(lines.selectExpr("'file'", "line_id", "line"))
    malformed_df = diagnose_records(
        validate_records(raw_df, "text", fields=()).filter("NOT well_formed")
    )
    if strict:
        fail_on_malformed(malformed_df)
    return replace_table(
        malformed_df.select("source", "source_id", *RECORD_ERROR_COLUMNS).distinct(),
        quarantine_path,
    )
