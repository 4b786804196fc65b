"""Decode batches of record lines and vector lines.

The nearest-centre search already requires sending the data to Python. Decoding it there with Arrow's regex
kernels and CSV reader is much cheaper than splitting and casting in the JVM and transferring the parsed values.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv

from strayflow import layout
from strayflow.kernels.arrays import to_mask

_NUMBER = layout.NUMBER_PATTERN
_TEXT = r"[^,\r\n]+"
_RECORD = ",".join(
    _TEXT if name in layout.TEXT_FIELDS else _NUMBER for name in layout.FIELDS
)
_NUMBERS = rf"{_NUMBER}(?:,{_NUMBER})*"
_INDEXES = r" *[0-9]+ *(?:, *[0-9]+ *)*"


class Decoded(NamedTuple):
    """A mask of the well-formed lines in a batch, with the vectors and named fields of those lines only."""

    well_formed: np.ndarray
    points: np.ndarray
    fields: pa.Table


def decode_records(lines: pa.Array) -> Decoded:
    """Decode connection records. A valid record has 41 or 42 non-empty fields and finite numeric features."""
    lines = pc.ascii_trim(lines.cast(pa.string()), layout.PADDING)
    well_formed = to_mask(
        pc.match_substring_regex(lines, rf"\A{_RECORD}(?:,{_TEXT})?\z")
    )
    lines = lines.filter(well_formed)

    is_unlabelled = pc.less(pc.count_substring(lines, ","), len(layout.FIELDS))
    column_types = {
        name: "double" if name in layout.FEATURES else "string"
        for name in layout.LABELLED_FIELDS
    }
    fields = _read_csv(
        lines, pc.if_else(is_unlabelled, ",\n", "\n"), pa.schema(column_types)
    )
    points = _stack(fields.select(layout.FEATURES))

    is_finite = np.isfinite(points).all(axis=1)
    if is_finite.all():
        return Decoded(well_formed, points, fields)
    well_formed[well_formed] = is_finite
    return Decoded(well_formed, points[is_finite], fields.filter(is_finite))


def decode_vectors(lines: pa.Array, dimensions: int) -> Decoded:
    """Decode dense ``[v,...]`` and sparse ``(size,[i,...],[v,...])`` lines. The ``sparse`` field flags the latter."""
    lines = pc.ascii_trim(lines.cast(pa.string()), layout.PADDING)
    points = np.full((len(lines), dimensions), np.nan)
    for decode in (_decode_dense_vectors, _decode_sparse_vectors):
        row_mask, vectors = decode(lines, dimensions)
        points[row_mask] = vectors
    well_formed = np.isfinite(points).all(axis=1)
    is_sparse = pc.starts_with(lines, "(").filter(well_formed)
    return Decoded(well_formed, points[well_formed], pa.table({"sparse": is_sparse}))


def _decode_dense_vectors(
    lines: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    row_mask = to_mask(pc.match_substring_regex(lines, rf"\A\[{_NUMBERS}\]\z"))
    row_mask &= to_mask(pc.equal(pc.count_substring(lines, ","), dimensions - 1))
    schema = pa.schema({str(i): "double" for i in range(dimensions)})
    return row_mask, _stack(
        _read_csv(pc.ascii_trim(lines.filter(row_mask), "[]"), "\n", schema)
    )


def _decode_sparse_vectors(
    lines: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode sparse lines to dense vectors. Vectors with unsorted, duplicate or out-of-range indexes become NaN."""
    lists_pattern = rf"\[(?P<indexes>{_INDEXES})? *\] *, *\[(?P<values>{_NUMBERS})? *\]"
    row_mask = to_mask(
        pc.match_substring_regex(
            lines, rf"\A\( *{dimensions} *, *{lists_pattern} *\)\z"
        )
    )
    parts = pc.split_pattern(pc.replace_substring(lines.filter(row_mask), " ", ""), "[")
    indexes, values = (
        _split_items(pc.ascii_rtrim(pc.list_element(parts, i), "],)")) for i in (1, 2)
    )

    lengths_match = to_mask(
        pc.equal(
            *(pc.list_value_length(items).fill_null(0) for items in (indexes, values))
        )
    )
    row_mask[row_mask] = lengths_match
    indexes, values = indexes.filter(lengths_match), values.filter(lengths_match)
    row_idx = pc.list_parent_indices(indexes).to_numpy()
    col_idx, flat_values = (
        items.flatten().cast(pa.float64()).to_numpy() for items in (indexes, values)
    )

    is_invalid = col_idx >= dimensions
    is_invalid[1:] |= (row_idx[1:] == row_idx[:-1]) & (col_idx[1:] <= col_idx[:-1])
    points = np.zeros((len(indexes), dimensions))
    points[row_idx[~is_invalid], col_idx[~is_invalid].astype(np.intp)] = flat_values[
        ~is_invalid
    ]
    points[row_idx[is_invalid]] = np.nan
    return row_mask, points


def _split_items(text: pa.Array) -> pa.ListArray:
    """Split each string on commas, returning null for empty strings."""
    return pc.split_pattern(pc.if_else(pc.equal(text, ""), None, text), ",")


def _read_csv(
    lines: pa.Array, line_endings: pa.Array | str, schema: pa.Schema
) -> pa.Table:
    """Parse CSV lines already known to match ``schema``. Empty text fields become null."""
    if len(lines) == 0:
        return schema.empty_table()
    terminated_lines = pc.binary_join_element_wise(lines, line_endings, "")
    buffer = pc.binary_join(
        pa.ListArray.from_arrays([0, len(terminated_lines)], terminated_lines), ""
    )[0].as_buffer()
    return csv.read_csv(
        buffer,
        csv.ReadOptions(
            column_names=schema.names, use_threads=False, block_size=buffer.size + 1
        ),
        csv.ParseOptions(quote_char=False),
        csv.ConvertOptions(
            column_types=schema,
            null_values=[""],
            strings_can_be_null=True,
            check_utf8=False,
        ),
    )


def _stack(table: pa.Table) -> np.ndarray:
    return np.ascontiguousarray(
        np.array([column.to_numpy() for column in table.columns]).T
    )
