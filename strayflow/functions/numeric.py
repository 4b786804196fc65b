"""Numeric expressions that handle null, NaN and infinity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strayflow.model import NOISE_FLOOR


def is_finite(value: Column) -> Column:
    """Check that a value is finite. NaN returns false because Spark orders it above infinity; null returns null."""
    return F.abs(value) < float("inf")


def is_vector(col_name: str, dimensions: int) -> Column:
    """Check that an array column contains exactly ``dimensions`` finite numbers. Never returns null."""
    quoted_col = quote_identifier(col_name)
    return F.expr(
        f"(size({quoted_col}) = {dimensions:d} AND forall({quoted_col}, v -> abs(v) < double('inf'))) IS TRUE"
    )


def zero_below_floor(
    *col_names: str, floor: float = NOISE_FLOOR, where: Column | bool = True
) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that replaces values below ``floor`` with 0."""
    return {
        name: F.when((F.col(name) < floor) & where, 0.0).otherwise(F.col(name))
        for name in col_names
    }


def clamped_mean(col_name: str) -> Column:
    """Compute the mean, clamped to [min, max] to limit rounding error and stay exact when all values are equal."""
    quoted_col = quote_identifier(col_name)
    return F.expr(
        f"least(greatest(avg({quoted_col}), min({quoted_col})), max({quoted_col}))"
    )


def vector_sum(col_name: str, dimensions: int) -> Column:
    """Sum an array column element-wise, using scalar sums to allow map-side partial aggregation."""
    return F.expr(
        f"array({', '.join(f'sum({quote_identifier(col_name)}[{i}])' for i in range(dimensions))})"
    )


def most_frequent(value: Column | str, count: Column) -> Column:
    """Return the value with the highest ``count``, breaking ties by the lowest value."""
    return F.min_by(value, F.struct(-count, value))


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return f"`{name.replace('`', '``')}`"
