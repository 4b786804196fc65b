"""Assemble and scale feature vectors from typed columns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from strayflow import layout
from strayflow.functions.numeric import is_vector, quote_identifier
from strayflow.model import NOISE_FLOOR, Scaling
from strayflow.operators.bounded import collect_bounded


def is_complete(df: DataFrame, columns: Sequence[str] = layout.FEATURES) -> Column:
    """Return a predicate that is true when none of ``columns`` is null, NaN or infinite. It never evaluates to null."""
    schema = df.schema
    fractional_columns = [
        name for name in columns if not isinstance(schema[name].dataType, IntegralType)
    ]
    conditions = [f"{quote_identifier(name)} IS NOT NULL" for name in columns]
    conditions += [
        f"abs({quote_identifier(name)}) < double('inf')" for name in fractional_columns
    ]
    return F.expr(" AND ".join(conditions))


def feature_vector(columns: Sequence[str] = layout.FEATURES) -> Column:
    """Assemble ``columns``, in order and unscaled, into an array of doubles."""
    return F.expr(
        f"array({', '.join(f'double({quote_identifier(name)})' for name in columns)})"
    )


def with_features(df: DataFrame, columns: Sequence[str] = layout.FEATURES) -> DataFrame:
    """Drop incomplete rows and add a ``features`` column. Missing values are not imputed."""
    return df.filter(is_complete(df, columns)).withColumn(
        "features", feature_vector(columns)
    )


def with_vector_features(df: DataFrame, column: str, dimensions: int) -> DataFrame:
    """Keep rows whose array ``column`` has exactly ``dimensions`` values, all finite, and add it as ``features``."""
    valid_df = df.filter(is_vector(column, dimensions))
    return valid_df.withColumn("features", F.col(column).cast("array<double>"))


def signed_log(vector: Column | str) -> Column:
    """Apply ``sign(v) * ln(1 + |v|)`` element-wise, so that byte counts do not dominate the other features."""
    return F.transform(vector, lambda value: F.signum(value) * F.log1p(F.abs(value)))


def compute_feature_moments(vectors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the count (``records``), ``mean`` and population ``stddev`` per group and feature index (``place``)."""
    exploded_df = vectors.select(
        *keys, F.posexplode("features").alias("place", "value")
    )
    return exploded_df.groupBy(*keys, "place").agg(
        F.count("*").alias("records"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("stddev"),
    )


def fit_scaling(vectors: DataFrame, dimensions: int = layout.DIMENSIONS) -> Scaling:
    """Fit a scaling that standardizes features to zero mean and unit variance. Constant features are only centered."""
    moments_df = compute_feature_moments(vectors).drop("records")
    indices, mean, stddev = (
        column.to_numpy()
        for column in collect_bounded(moments_df, dimensions, "features").columns
    )
    offset = np.zeros(dimensions)
    scale = np.ones(dimensions)
    offset[indices] = np.where(np.isfinite(mean), mean, 0.0)
    scale[indices] = np.where(
        np.isfinite(stddev) & (stddev >= NOISE_FLOOR), stddev, 1.0
    )
    return Scaling(offset, scale)
