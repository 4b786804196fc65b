"""Exact rank statistics over groups of any size.

Rows are first aggregated by score, so a heavily repeated score becomes one row. The distinct scores are then
split into range partitions of roughly equal size. Window functions run within each range, and ranges are
combined using their totals, so no task ever sorts a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from strayflow.operators.bounded import collect_bounded, create_local_df
from strayflow.storage.scratch import materialize

_MAX_RANGES = 1 << 20


def ranking_auc(
    df: DataFrame, keys: Sequence[str], score_column: str, is_positive: Column
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc`` for each group.

    ``auc`` is the probability that a positive scores higher than a negative, with ties counting as half.
    It is null for a group that lacks either class.
    """
    by_score = df.groupBy(*keys, score_column).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )
    ties = by_score.withColumn("wins", F.col("positives") * (F.col("negatives") / 2))
    by_range = _merge_win_counts(
        _with_range_partition_id(ties, *keys, score_column),
        [*keys, "_range"],
        score_column,
    )
    pair_count = F.col("positives").cast("double") * F.col("negatives")
    return (
        _merge_win_counts(by_range, keys, "_range")
        .withColumn("auc", F.try_divide("wins", pair_count))
        .drop("wins")
    )


def upper_quantiles(
    df: DataFrame, score_column: str, per_mille: Sequence[int]
) -> DataFrame:
    """For each rate in ``per_mille``, return the lowest score exceeded by at most that proportion of rows.

    ``total`` counts all rows and ``above`` counts those with a higher score. Empty input gives an empty result.
    """
    by_score = df.groupBy(score_column).agg(F.count("*").alias("ties"))
    # Range boundaries are sampled, so materialize once to ensure both passes read the same ranges.
    ranges = materialize(
        _with_range_partition_id(by_score, F.desc(score_column)), "score-ranges"
    )
    sizes = collect_bounded(
        ranges.groupBy("_range").agg(F.sum("ties")), _MAX_RANGES, "ranges"
    ).sort_by("_range")
    range_ids, counts = (column.to_numpy() for column in sizes.columns)

    total = int(counts.sum())
    offsets = np.cumsum(counts) - counts
    rates = list(per_mille) if total else []
    target_ranks = [min(total * rate // 1000, total - 1) for rate in rates]
    range_indexes = np.searchsorted(offsets, target_ranks, side="right") - 1
    targets = create_local_df(
        df.sparkSession,
        "per_mille int, allowed bigint, _range int, start bigint",
        [rates, target_ranks, range_ids[range_indexes], offsets[range_indexes]],
    )
    above = F.col("start") + _exclusive_running_sum(
        "ties", Window.partitionBy("per_mille").orderBy(F.desc(score_column))
    )
    return (
        ranges.filter(F.col("_range").isin(range_ids[range_indexes].tolist()))
        .join(F.broadcast(targets), "_range")
        .withColumn("above", above)
        .filter("above <= allowed AND allowed < above + ties")
        .select(
            "per_mille",
            F.lit(total).cast("bigint").alias("total"),
            score_column,
            "above",
        )
    )


def _with_range_partition_id(df: DataFrame, *order_by: Column | str) -> DataFrame:
    return df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        column
    )


def _merge_win_counts(
    partial_counts: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Sum ordered partial counts by key, adding a win for each pair of a positive and a negative in a preceding row."""
    preceding_negatives = _exclusive_running_sum(
        "negatives", Window.partitionBy(*keys).orderBy(order_by)
    )
    wins = F.col("wins") + F.col("positives").cast("double") * preceding_negatives
    sums = (F.sum(name).alias(name) for name in ("positives", "negatives", "wins"))
    return partial_counts.withColumn("wins", wins).groupBy(*keys).agg(*sums)
