"""Parse record lines and vector lines into typed columns.

``parse_*`` drops malformed lines. ``validate_*`` keeps every line and adds a ``well_formed`` flag, and
``diagnose_*`` then adds error details. All support batch and streaming DataFrames and pass other columns through.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strayflow import layout
from strayflow.functions.text import strip, to_number
from strayflow.kernels.arrays import from_matrix, to_lists
from strayflow.kernels.decoding import Decoded, decode_records, decode_vectors
from strayflow.operators.measures import Measure, as_struct

RECORD_ERROR_COLUMNS = ("raw_text", "field_count", "reason", "field_index")
VECTOR_ERROR_COLUMNS = ("raw_text", "reason")

_RECORD_TYPES = {
    **{
        name: "double" if name in layout.FEATURES else "string"
        for name in layout.LABELLED_FIELDS
    },
    "features": "array<double>",
}
_VECTOR_TYPES = {"features": "array<double>", "sparse": "boolean"}


def parse_records(
    lines: DataFrame,
    column: str,
    fields: Sequence[str] = layout.LABELLED_FIELDS,
    measure: Measure | None = None,
) -> DataFrame:
    """Parse the records in ``column``, adding ``fields`` and the ``measure`` columns. Malformed rows are dropped.

    A stripped line is well-formed if it contains no CR or LF, has 41 or 42 non-empty comma-separated fields,
    and all its features are finite decimal numbers. ``fields`` may also include the ``features`` vector.
    """
    return lines.select(
        "*", F.inline(_decode_record_column(column, fields, measure))
    ).drop("well_formed")


def validate_records(
    lines: DataFrame,
    column: str,
    fields: Sequence[str] = layout.LABELLED_FIELDS,
    measure: Measure | None = None,
) -> DataFrame:
    """Like ``parse_records``, but keep malformed rows along with their ``raw_text``."""
    return _validate_lines(
        lines, column, _decode_record_column(column, fields, measure)
    )


def diagnose_records(validated_df: DataFrame) -> DataFrame:
    """Add ``field_count``, ``reason`` and ``field_index`` for malformed records.

    ``reason`` is the first of ``line_break``, ``field_count``, ``empty_field`` and ``bad_number`` that
    applies. For the last two, ``field_index`` is the zero-based index of the first invalid field.
    """
    return validated_df.select("*", *_record_diagnosis())


def parse_vectors(
    lines: DataFrame, column: str = "line", dimensions: int = layout.DIMENSIONS
) -> DataFrame:
    """Parse the vectors in ``column`` into dense ``features`` and a ``sparse`` input flag. Malformed rows are dropped.

    A line is ``[v,v,...]`` or ``(size,[i,...],[v,...])`` with ascending indexes. Vectors of the wrong length
    are treated as malformed, never padded or truncated.
    """
    return lines.select("*", F.inline(_decode_vector_column(column, dimensions))).drop(
        "well_formed"
    )


def validate_vectors(
    lines: DataFrame,
    column: str = "line",
    dimensions: int = layout.DIMENSIONS,
    measure: Measure | None = None,
) -> DataFrame:
    """Like ``parse_vectors``, but keep malformed rows along with their ``raw_text``.

    If ``measure`` is given, its output replaces the vector columns.
    """
    return _validate_lines(
        lines, column, _decode_vector_column(column, dimensions, measure)
    )


def diagnose_vectors(
    validated_df: DataFrame, dimensions: int = layout.DIMENSIONS
) -> DataFrame:
    """Add a ``reason`` for malformed vectors.

    It is the first of ``empty``, ``brackets``, ``length``, ``bad_number`` and ``bad_index`` that applies.
    """
    return validated_df.select("*", _vector_diagnosis(dimensions))


def _validate_lines(lines: DataFrame, column: str, decoded: Column) -> DataFrame:
    """Expand ``decoded`` and flag each row. Only malformed rows get ``raw_text``, so diagnosis skips valid rows."""
    is_malformed = F.isnull("well_formed")
    return lines.select("*", F.inline_outer(decoded)).withColumns(
        {"well_formed": ~is_malformed, "raw_text": F.when(is_malformed, F.col(column))}
    )


@functools.cache
def _record_diagnosis() -> tuple[Column, ...]:
    text = strip("raw_text")
    parts = F.split(text, ",")
    text_indexes = [
        index
        for index, name in enumerate(layout.LABELLED_FIELDS)
        if name not in layout.FEATURES
    ]
    bad_numbers = F.transform(
        parts, lambda part, index: ~index.isin(text_indexes) & to_number(part).isNull()
    )

    field_count = F.when(text != "", F.size(parts)).otherwise(0)
    has_line_break = text.contains("\n") | text.contains("\r")
    has_bad_count = ~field_count.between(
        len(layout.FIELDS), len(layout.LABELLED_FIELDS)
    )
    has_empty_field = F.array_contains(parts, "")
    reason = (
        F.when(has_line_break, "line_break")
        .when(has_bad_count, "field_count")
        .when(has_empty_field, "empty_field")
    )
    error_position = F.when(has_empty_field, F.array_position(parts, "")).otherwise(
        F.array_position(bad_numbers, True)
    )
    return (
        _if_malformed(field_count, "field_count"),
        _if_malformed(reason.otherwise("bad_number"), "reason"),
        _if_malformed(
            F.when(~has_line_break & ~has_bad_count, error_position.cast("int") - 1),
            "field_index",
        ),
    )


@functools.cache
def _vector_diagnosis(dimensions: int) -> Column:
    text = strip("raw_text")
    is_dense = text.rlike(r"\A\[[^\[\]]*\]\z")
    is_sparse = text.rlike(r"\A\([^,]*, *\[[^\[\]]*\] *, *\[[^\[\]]*\] *\)\z")
    values_text = F.substring_index(F.substring_index(text, "[", -1), "]", 1)
    values = F.split(values_text, ",")
    declared_length = F.btrim(F.substring_index(text, ",", 1), F.lit("( "))
    length = F.when(is_dense, F.size(values).cast("string")).otherwise(declared_length)
    has_bad_number = (F.trim(values_text) != "") & F.exists(
        values, lambda value: to_number(value).isNull()
    )
    reason = (
        F.when(text.isNull() | (text == ""), "empty")
        .when(~is_dense & ~is_sparse, "brackets")
        .when(length != str(dimensions), "length")
        .when(is_dense | has_bad_number, "bad_number")
        .otherwise("bad_index")
    )
    return _if_malformed(reason, "reason")


def _if_malformed(value: Column, name: str) -> Column:
    return F.when(~F.col("well_formed"), value).alias(name)


def _decode_record_column(
    column: str, fields: Sequence[str], measure: Measure | None
) -> Column:
    if measure is not None and measure.dimensions != layout.DIMENSIONS:
        raise ValueError(
            f"records have {layout.DIMENSIONS} features, but the model has {measure.dimensions}"
        )
    return _decode_column(
        column, decode_records, {name: _RECORD_TYPES[name] for name in fields}, measure
    )


def _decode_vector_column(
    column: str, dimensions: int, measure: Measure | None = None
) -> Column:
    return _decode_column(
        column,
        lambda lines: decode_vectors(lines, dimensions),
        {} if measure else _VECTOR_TYPES,
        measure,
    )


def _decode_column(
    column: str,
    decode: Callable[[pa.Array], Decoded],
    field_types: Mapping[str, str],
    measure: Measure | None,
) -> Column:
    """Decode each line into an array that contains one struct, or is empty if the line is malformed."""
    compute, arguments, keys = (
        (measure.compute, measure.arguments, measure.fields)
        if measure
        else (None, (), ())
    )
    schema = [
        "well_formed boolean",
        *(f"{name} {data_type}" for name, data_type in field_types.items()),
    ]
    if measure:
        schema.append(measure.schema)

    def decode_lines(lines, *args):
        well_formed, points, fields = decode(lines)
        columns = {"well_formed": pa.repeat(True, len(points))}
        for name in field_types:
            columns[name] = (
                from_matrix(points)
                if name == "features"
                else fields[name].combine_chunks()
            )
        if compute:
            filtered_args = [arg.filter(well_formed) for arg in args]
            columns.update(
                compute(points, *filtered_args, *(fields[name] for name in keys))
            )
        return to_lists(as_struct(columns), well_formed)

    return F.arrow_udf(decode_lines, f"array<struct<{', '.join(schema)}>>")(
        column, *arguments
    )
