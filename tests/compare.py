"""Compare query results, ignoring row order and allowing for floating-point error."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from strayflow.plans.expected import expected_sql


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def assert_matches_sql(spark, query, data_dir, **options) -> None:
    expected = connect(data_dir).sql(expected_sql(query)).to_arrow_table()
    assert_same_rows(query(spark, str(data_dir), **options).toArrow(), expected)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert [_normalize_type(dtype) for dtype in actual.schema.types] == [
        _normalize_type(dtype) for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _normalize_type(dtype: pa.DataType):
    return "timestamp" if pa.types.is_timestamp(dtype) else dtype


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return sorted rows with float and list columns moved last, so rounding errors do not affect the order."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    columns.sort(
        key=lambda column: (
            pa.types.is_list(column.type),
            pa.types.is_floating(column.type),
        )
    )
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_close(found, wanted) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
