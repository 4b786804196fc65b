"""Tables partitioned into accepted and quarantined rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strayflow.storage.tables import replace_table


class MalformedInputError(ValueError):
    """Raised in strict mode for a malformed line that would otherwise be quarantined."""


class ValidationResult(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


def outcome() -> Column:
    return (
        F.when(F.col("well_formed"), "accepted")
        .otherwise("quarantined")
        .alias("outcome")
    )


def fail_on_malformed(df: DataFrame) -> None:
    if (
        malformed_row := df.filter("NOT well_formed")
        .select("reason", "raw_text")
        .first()
    ):
        raise MalformedInputError(
            f"malformed input ({malformed_row.reason}): {malformed_row.raw_text!r}"
        )


def write_with_quarantine(
    df: DataFrame,
    location: str,
    accepted_cols: Sequence[str],
    quarantined_cols: Sequence[str],
    strict: bool = False,
) -> ValidationResult:
    """Replace a table with the given columns of the well-formed and malformed rows, and read both sets back.

    A single write produces the ``outcome=accepted`` and ``outcome=quarantined`` partitions. The input is
    read once without caching, and every row ends up in exactly one of them.
    """
    if strict:
        fail_on_malformed(df)
    columns = dict.fromkeys([*accepted_cols, *quarantined_cols])
    stored_df = replace_table(df.select(*columns, outcome()), location, ["outcome"])
    return ValidationResult(
        stored_df.filter("outcome = 'accepted'").select(*accepted_cols),
        stored_df.filter("outcome = 'quarantined'").select(*quarantined_cols),
    )
