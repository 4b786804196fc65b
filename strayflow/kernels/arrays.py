"""Conversions between Arrow columns and NumPy matrices."""

from __future__ import annotations

import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def ieee_arithmetic(function: Callable) -> Callable:
    """Suppress floating-point warnings in ``function`` so overflow and 0/0 yield infinity and NaN, as in Spark."""

    @functools.wraps(function)
    def wrapper(*args, **kwargs):
        with np.errstate(all="ignore"):
            return function(*args, **kwargs)

    return wrapper


def to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert a list column, or a binary column of packed doubles, to a matrix with one row per vector."""
    if pa.types.is_binary(vectors.type) or pa.types.is_large_binary(vectors.type):
        return np.frombuffer(b"".join(vectors.to_pylist())).reshape(-1, dimensions)
    if not to_mask(pc.equal(pc.list_value_length(vectors), dimensions)).all():
        raise ValueError(f"every vector must hold exactly {dimensions} values")
    values = (
        vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    )
    if not np.isfinite(values).all():
        raise ValueError("vectors must hold finite numbers only")
    return values.reshape(-1, dimensions)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list of doubles per row."""
    return to_lists(
        pa.array(matrix.ravel(), pa.float64()), np.full(len(matrix), matrix.shape[1])
    )


def to_lists(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, values)


def to_mask(flags: pa.Array) -> np.ndarray:
    """Convert ``flags`` to a writable boolean mask, treating null as false."""
    return flags.fill_null(False).to_numpy(zero_copy_only=False, writable=True)


def nan_to_null(values: np.ndarray) -> pa.Array:
    """Convert ``values`` to Arrow doubles, replacing NaN (NumPy's missing value marker) with null."""
    return pa.array(values, pa.float64(), mask=np.isnan(values))
