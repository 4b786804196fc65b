"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) on Spark tables.

Each byte is encoded as eight binary decisions. Each decision, identified by its bit prefix, has a context tree whose
nodes are the preceding 0, 1, ... ``depth`` bytes. A node mixes its own Krichevsky-Trofimov estimate with the product
of its children's probabilities, with equal prior weight, so the root mixes all prunings of the tree. The mixture
depends only on the counts, not on observation order, so it can be computed with one aggregation per depth.

A *gram* is a byte n-gram packed into an integer: the predicted byte is the least significant, followed by the
context bytes, most recent first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strayflow.llm.frames import CheckpointStore

MAX_DEPTH = 6
_STIRLING_SHIFT = 8


def compute_code_lengths(
    grams_df: DataFrame, depth: int, checkpoints: CheckpointStore
) -> DataFrame:
    """Compute the code length, in ``bits``, of each gram's predicted byte.

    Expects one row per distinct ``gram`` with its training ``count``, which may be 0.
    """
    gram, bit_index = F.col("gram"), F.col("place")
    byte = gram.bitwiseAND(0xFF)
    # A node ID is the gram with its predicted byte replaced by a leading 1 followed by the bits already encoded.
    decisions_df = grams_df.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(7)))
    ).select(
        "gram",
        "count",
        (
            gram - byte + F.call_function("shiftright", byte + 0x100, bit_index + 1)
        ).alias("node"),
        F.getbit(gram, bit_index).alias("bit"),
    )
    ones = F.col("count") * F.col("bit")
    bit_counts = F.sum(F.col("count") - ones).alias("zeros"), F.sum(ones).alias("ones")
    leaves_df = (
        decisions_df.groupBy("node")
        .agg(*bit_counts)
        .withColumns({"log_weighted": _log_kt_estimate(), "own": F.lit(1.0)})
    )
    level_dfs = [checkpoints.table(leaves_df)]
    for level in reversed(range(depth)):
        level_dfs.insert(
            0, checkpoints.table(_compute_parent_weights(level_dfs[0], level))
        )

    mixture_df = _mix_probabilities(
        level_dfs[0].withColumns(
            {"zero": F.lit(0.0), "one": F.lit(0.0), "rest": F.lit(1.0)}
        )
    )
    for level, nodes_df in enumerate(level_dfs[1:]):
        parents_df = mixture_df.withColumnRenamed("node", "parent")
        mixture_df = _mix_probabilities(
            nodes_df.withColumn("parent", _ancestor(level)).join(parents_df, "parent")
        )
    probability = F.when(F.col("bit") == 1, F.col("one")).otherwise(F.col("zero"))
    return (
        decisions_df.join(mixture_df, "node")
        .groupBy("gram")
        .agg(F.sum(-F.log2(probability)).alias("bits"))
    )


def _ancestor(level: int) -> Column:
    return F.col("node").bitwiseAND((1 << 8 * (level + 1)) - 1)


def _compute_parent_weights(children_df: DataFrame, level: int) -> DataFrame:
    """Compute each parent node's weighted log probability and the posterior weight of its ``own`` estimate."""
    sums = (F.sum(name).alias(name) for name in ("zeros", "ones", "log_weighted"))
    parents_df = (
        children_df.groupBy(_ancestor(level).alias("node"))
        .agg(*sums)
        .withColumn("log_estimate", _log_kt_estimate())
    )
    log_estimate = F.col("log_estimate")
    log_children = F.col("log_weighted")
    log_sum = F.greatest(log_estimate, log_children) + F.log1p(
        F.exp(-F.abs(log_estimate - log_children))
    )
    weight_columns = {
        "log_weighted": log_sum - math.log(2),
        "own": F.exp(log_estimate - log_sum),
    }
    return parents_df.withColumns(weight_columns).drop("log_estimate")


def _mix_probabilities(nodes_df: DataFrame) -> DataFrame:
    """Add each node's weighted estimate to the ``zero`` and ``one`` probabilities accumulated from its ancestors.

    ``rest`` is the remaining mixture weight, which is passed down to the node's children.
    """
    scale = F.col("rest") * F.col("own") / (F.col("zeros") + F.col("ones") + 1)
    return nodes_df.select(
        "node",
        (F.col("zero") + scale * (F.col("zeros") + 0.5)).alias("zero"),
        (F.col("one") + scale * (F.col("ones") + 0.5)).alias("one"),
        (F.col("rest") * (1 - F.col("own"))).alias("rest"),
    )


def _log_kt_estimate() -> Column:
    """Return the natural log of the Krichevsky-Trofimov probability for the bit counts ``zeros`` and ``ones``."""
    zeros, ones = F.col("zeros"), F.col("ones")
    log_estimate = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )
    return F.when(zeros + ones > 0, log_estimate).otherwise(0.0)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma using Stirling's series at ``x + 8`` (accurate to 11 digits) and the gamma recurrence."""
    z = x + _STIRLING_SHIFT
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / (z * z)) / (z * z)) / (z * z)
    ) / z
    rising_factorial = math.prod(x + i for i in range(_STIRLING_SHIFT))
    return (
        (z - 0.5) * F.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - F.log(rising_factorial)
    )
