"""Deterministic random sampling based on a hash of a seed and a row key.

Results are reproducible regardless of task retries, row order or partitioning.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def keyed_hash(seed: int, *keys: Column | str) -> Column:
    return F.xxhash64(F.lit(seed).cast("bigint"), *keys)


def uniform_integer(bound: int, seed: int, *keys: Column | str) -> Column:
    """Sample an integer uniformly from ``0 .. bound - 1``."""
    return F.pmod(keyed_hash(seed, *keys), F.lit(bound))


def uniform(seed: int, *keys: Column | str) -> Column:
    """Sample a double uniformly from ``[0, 1)``."""
    return uniform_integer(2**_MANTISSA_BITS, seed, *keys) / float(2**_MANTISSA_BITS)


def poisson_quantile(mean: float, uniform_sample: Column) -> Column:
    """Convert a uniform sample to a Poisson count using the inverse CDF."""
    if mean < 0:
        raise ValueError(f"a Poisson mean cannot be negative: {mean}")
    if mean == 0:
        return F.lit(0)
    # Beyond this cutoff, the tail probability is smaller than the resolution of the uniform samples.
    counts = range(math.ceil(mean + 9 * math.sqrt(mean) + 12))
    probabilities = [
        math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        for count in counts
    ]
    return F.size(
        F.filter(
            F.lit(np.cumsum(probabilities)),
            lambda cdf_value: cdf_value <= uniform_sample,
        )
    )
