"""Data augmentation: replicate rows, perturb numeric fields, and serialize rows as record lines."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from strayflow import layout
from strayflow.functions import fields
from strayflow.functions.draws import keyed_hash
from strayflow.functions.numeric import quote_identifier
from strayflow.functions.text import strip
from strayflow.operators.features import is_complete
from strayflow.operators.parsing import (
    RECORD_ERROR_COLUMNS,
    diagnose_records,
    validate_records,
)

_DRAW = fields.disable_whole_stage_codegen("_draw")


def replicate(rows: DataFrame, factor: int) -> DataFrame:
    """Return ``factor`` copies of each row, numbered by a zero-based ``copy_no`` column."""
    if factor < 1:
        raise ValueError(f"a replication factor must be at least 1, not {factor}")
    return rows.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(0), F.lit(factor - 1)))
    )


def perturb(
    rows: DataFrame,
    keys: Sequence[str],
    seed: int,
    counts: Sequence[str] = layout.COUNT_FIELDS,
    rates: Sequence[str] = layout.RATE_FIELDS,
) -> DataFrame:
    """Perturb each count and rate by -1, 0 or 1 steps, chosen by a hash of ``seed`` and the row's ``keys``.

    Counts never fall below 0 and rates are clamped to [0, 1]. Nulls, NaNs, infinities and other columns are unchanged.
    """
    perturbed_exprs = _build_perturbation_exprs(
        rows, lambda index: fields.random_step(_DRAW, index), counts, rates
    )
    select_exprs = (
        (
            f"{perturbed_exprs[name]} AS {quote_identifier(name)}"
            if name in perturbed_exprs
            else quote_identifier(name)
        )
        for name in rows.columns
    )
    return rows.withColumn("_draw", keyed_hash(seed, *keys)).selectExpr(*select_exprs)


def shifted_features(rows: DataFrame, direction: int) -> Column:
    """Return a bound of ``perturb``: the feature vector with every count and rate shifted down (-1) or up (1)."""
    perturbed_exprs = _build_perturbation_exprs(
        rows, lambda _: f"({direction})", layout.COUNT_FIELDS, layout.RATE_FIELDS
    )
    first, *rest = (
        f"double({perturbed_exprs.get(name, name)})" for name in layout.FEATURES
    )
    return F.expr(
        f"array({', '.join([fields.disable_whole_stage_codegen(first), *rest])})"
    )


def format_records(rows: DataFrame) -> DataFrame:
    """Serialize each typed connection record into ``line``, or set ``reason`` if it fails validation.

    A row is ``well_formed`` unless a feature is missing (``incomplete``) or a text field would not round-trip
    (``bad_text``) because it is null, empty, or contains a comma or line break. A null label is omitted.
    """
    text_exprs = [*layout.TEXT_FIELDS, f"coalesce({layout.LABEL}, 'none')"]
    valid_text_expr = " AND ".join(
        rf"{expr} RLIKE r'\A[^,\r\n]+\z'" for expr in text_exprs
    )
    reason = F.when(~is_complete(rows), "incomplete").when(
        F.expr(f"({valid_text_expr}) IS NOT TRUE"), "bad_text"
    )
    field_exprs = (
        fields.format_two_decimals(name) if name in layout.RATE_FIELDS else name
        for name in layout.LABELLED_FIELDS
    )
    well_formed_expr = fields.disable_whole_stage_codegen("well_formed")
    return (
        rows.withColumn("reason", reason)
        .withColumn("well_formed", F.col("reason").isNull())
        .withColumn(
            "line",
            F.expr(
                f"if({well_formed_expr}, concat_ws(',', {', '.join(field_exprs)}), NULL)"
            ),
        )
    )


def augment_lines(
    lines: DataFrame, factor: int, seed: int, key: str = "line_id"
) -> DataFrame:
    """Return ``factor`` perturbed copies of each well-formed record ``line``, with its ``key`` and a ``copy_no``.

    Text fields, binary flags and the label are copied verbatim. A malformed line produces a single row with
    its error details.
    """

    def build_field_expr(index: int, name: str) -> str:
        if name not in layout.COUNT_FIELDS + layout.RATE_FIELDS:
            return f"get(_spelling, {index})"
        value = f"get(features, {layout.FEATURES.index(name)})"
        step = fields.random_step(_DRAW, index)
        if name in layout.RATE_FIELDS:
            return fields.format_rate(fields.perturb_rate(value, step))
        return fields.perturb_double(value, step, as_text=True)

    validated_df = diagnose_records(
        validate_records(lines.select(key, "line"), "line", ["features"])
    )
    replicated_df = replicate(
        validated_df.withColumn("_spelling", F.split(strip("line"), ",")), factor
    )
    hashed_df = replicated_df.filter("well_formed OR copy_no = 0").withColumn(
        "_draw", keyed_hash(seed, key, "copy_no")
    )
    fields_sql = ", ".join(
        build_field_expr(index, name)
        for index, name in enumerate(layout.LABELLED_FIELDS)
    )
    line = F.expr(f"if(well_formed, concat_ws(',', {fields_sql}), NULL) AS line")
    return hashed_df.select(key, "copy_no", line, "well_formed", *RECORD_ERROR_COLUMNS)


def _build_perturbation_exprs(
    rows: DataFrame,
    step_fn: Callable[[int], str],
    counts: Sequence[str],
    rates: Sequence[str],
) -> dict[str, str]:
    """Map each perturbed column to its SQL. ``step_fn(n)`` returns the SQL for the n-th column's step (-1, 0 or 1)."""
    schema, exprs = rows.schema, {}
    for index, name in enumerate([*counts, *rates]):
        value = quote_identifier(name)
        if name in rates:
            exprs[name] = fields.if_finite(
                value, fields.perturb_rate(value, step_fn(index))
            )
        elif isinstance(schema[name].dataType, IntegralType):
            exprs[name] = fields.perturb_integer(value, step_fn(index))
        else:
            exprs[name] = fields.if_finite(
                value, fields.perturb_double(value, step_fn(index))
            )
    return exprs
