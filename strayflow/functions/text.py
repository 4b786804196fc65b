"""Expressions for parsing text and serializing vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strayflow import layout
from strayflow.functions.numeric import is_finite


def strip(text: Column | str) -> Column:
    """Trim leading and trailing spaces, tabs, CR and LF."""
    return F.btrim(text, F.lit(layout.PADDING))


def to_number(text: Column) -> Column:
    """Parse a finite decimal string as a double; return null for anything else, such as ``NaN``, ``0x1F`` or ``7d``."""
    value = text.try_cast("double")
    return F.when(text.rlike(rf"\A{layout.NUMBER_PATTERN}\z") & is_finite(value), value)


def format_dense_vector(vector: Column) -> Column:
    """Serialize a dense vector as ``[v,v,...]``. The doubles round-trip exactly."""
    return F.to_json(vector)
