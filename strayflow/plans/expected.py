"""Load the brute-force DuckDB reference SQL that tests use to verify each query's result.

Each statement is stored next to its query as ``<query name>.sql`` and may use the relations in ``relations.sql``.
The tables in the data directory must be registered as views with the same names.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def expected_sql(query: Callable) -> str | None:
    """Return the full reference SQL for a query function, or None if its result cannot be expressed in SQL."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not sql_path.exists():
        return None
    relations_sql = Path(__file__).with_name("relations.sql").read_text()
    return f"{relations_sql}SELECT * FROM (\n{sql_path.read_text()})"
