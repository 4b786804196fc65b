"""Initialize cluster centres in one pass, for a whole table or per group.

Each task summarizes its vectors as a few weighted points per group. Spark merges these summaries in a
tree aggregation, and k-means++ runs on each group's result. No step holds more than a fixed number of
summaries, so skew is not a problem, even with a third of all rows in one group. Distant outliers remain
separate points: a uniform sample would miss them, yet they dominate the cost on long-tailed data.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strayflow.kernels.arrays import to_matrix
from strayflow.kernels.summaries import condense, fit_centers
from strayflow.model import ClusterModel, Scaling
from strayflow.operators.bounded import collect_bounded

_POINTS_PER_CENTER = 8
_MIN_SUMMARY_POINTS = 64
_TASK_BUFFER_POINTS = 50_000
_SUMMARIES_PER_MERGE = 64

# Small models can converge to poor local optima and are cheap to refit, so restart until this many centres are fitted.
_RESTART_CENTER_BUDGET = 60
_MAX_RESTARTS = 4


def seed_models(
    vectors: DataFrame,
    dimensions: int,
    k_values: Sequence[int],
    seed: int,
    scaling: Scaling | None = None,
) -> list[ClusterModel]:
    """Initialize a model with at most ``k`` centres from ``features`` for each ``k`` in ``k_values``."""
    fitted = _fit(
        _summarize_vectors(vectors, [], dimensions, max(k_values), seed, scaling),
        [],
        dimensions,
        k_values,
        seed,
    )
    rows = collect_bounded(
        fitted.drop("packed_centers"), len(k_values), "models"
    ).to_pylist()
    models_by_k = {
        row["k"]: ClusterModel.of(row["centers"], row["weights"]) for row in rows
    }
    return [
        replace(models_by_k.get(k, ClusterModel.empty(dimensions)), scaling=scaling)
        for k in k_values
    ]


def seed_groups(
    vectors: DataFrame, keys: Sequence[str], dimensions: int, k: int, seed: int
) -> DataFrame:
    """Return one row per group of ``keys`` with at most ``k`` ``centers``, also serialized as ``packed_centers``."""
    return _fit(
        _summarize_vectors(vectors, keys, dimensions, k, seed, None),
        keys,
        dimensions,
        [k],
        seed,
    )


def _summarize_vectors(
    vectors: DataFrame,
    keys: Sequence[str],
    dimensions: int,
    k: int,
    seed: int,
    scaling: Scaling | None,
) -> DataFrame:
    """Summarize each group's vectors as weighted points, merged down to at most ``_SUMMARIES_PER_MERGE`` shards."""
    if k < 1:
        raise ValueError("a model needs at least one centre")
    summary_size = max(_MIN_SUMMARY_POINTS, _POINTS_PER_CENTER * k)
    capacity = max(_TASK_BUFFER_POINTS, 4 * summary_size)
    schema = _keyed_schema(vectors, keys, "shard int, points binary, weights binary")
    arrow_schema = to_arrow_schema(schema)

    def build_summary_row(
        key: Sequence, shard: int, points: np.ndarray, weights: np.ndarray
    ) -> dict:
        return dict(
            zip(keys, key),
            shard=shard,
            points=points.tobytes(),
            weights=weights.tobytes(),
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        buffers = _WeightedPointBuffers(
            summary_size, np.random.default_rng([seed, shard])
        )

        def flush_buffers() -> pa.RecordBatch:
            rows = [
                build_summary_row(key, shard, *summary)
                for key, summary in buffers.drain()
            ]
            return pa.RecordBatch.from_pylist(rows, arrow_schema)

        for batch in batches:
            points = to_matrix(batch["features"], dimensions)
            for key, selector in _iter_groups(batch, keys):
                buffers.add(
                    key,
                    (
                        points[selector]
                        if scaling is None
                        else scaling.apply(points[selector])
                    ),
                )
            if buffers.held >= capacity:
                buffers.condense()
                if buffers.held >= capacity // 2:
                    yield flush_buffers()
        yield flush_buffers()

    def merge_group(group: pa.Table) -> pa.Table:
        *key, shard = (group[name][0].as_py() for name in (*keys, "shard"))
        summary = condense(
            *_merge_summaries(group, dimensions),
            summary_size,
            np.random.default_rng([seed, shard]),
        )
        return pa.Table.from_pylist(
            [build_summary_row(key, shard, *summary)], arrow_schema
        )

    vectors = vectors.select(*keys, "features")
    summaries = vectors.mapInArrow(summarize_partition, schema)
    num_shards = vectors.rdd.getNumPartitions()
    while num_shards > _SUMMARIES_PER_MERGE:
        num_shards = -(-num_shards // _SUMMARIES_PER_MERGE)
        resharded_df = summaries.withColumn(
            "shard", F.expr(f"int(shard div {_SUMMARIES_PER_MERGE})")
        )
        summaries = resharded_df.groupBy(*keys, "shard").applyInArrow(
            merge_group, schema
        )
    return summaries


def _fit(
    summaries: DataFrame,
    keys: Sequence[str],
    dimensions: int,
    k_values: Sequence[int],
    seed: int,
) -> DataFrame:
    """Fit ``centers`` and ``weights``, returning one row per group and ``k``.

    ``packed_centers`` contains the serialized centres, padded to ``k`` by repetition.
    """
    columns = "k int, centers array<array<double>>, weights array<double>, packed_centers binary"
    schema = _keyed_schema(summaries, keys, columns)
    arrow_schema = to_arrow_schema(schema)

    def fit_group(group: pa.Table) -> pa.Table:
        *key, k = (group[name][0].as_py() for name in (*keys, "k"))
        restarts = min(_MAX_RESTARTS, -(-_RESTART_CENTER_BUDGET // k))
        centers, weights = fit_centers(
            *_merge_summaries(group, dimensions),
            k,
            restarts,
            np.random.default_rng([seed, k]),
        )
        padded = np.resize(centers, (k, dimensions))
        row = dict(
            zip(keys, key),
            k=k,
            centers=centers.tolist(),
            weights=weights,
            packed_centers=padded.tobytes(),
        )
        return pa.Table.from_pylist([row], arrow_schema)

    summaries_by_k = summaries.withColumn("k", F.explode(F.lit(sorted(set(k_values)))))
    # These rows are small but CPU-intensive. Repartition explicitly so Spark does not coalesce them into one task.
    num_cores = summaries.sparkSession.sparkContext.defaultParallelism
    return (
        summaries_by_k.repartition(num_cores, *keys, "k")
        .groupBy(*keys, "k")
        .applyInArrow(fit_group, schema)
    )


class _WeightedPointBuffers:
    """Per-group buffers of weighted points within a single task."""

    def __init__(self, size: int, rng: np.random.Generator) -> None:
        self._size, self._rng = size, rng
        self._parts: dict[tuple, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(
            list
        )
        self.held = 0

    def add(self, key: tuple, points: np.ndarray) -> None:
        self._parts[key].append((points, np.ones(len(points))))
        self.held += len(points)

    def condense(self) -> None:
        for parts in self._parts.values():
            parts[:] = [
                condense(*map(np.concatenate, zip(*parts)), self._size, self._rng)
            ]
        self.held = sum(len(weights) for [(_, weights)] in self._parts.values())

    def drain(self) -> list[tuple[tuple, tuple[np.ndarray, np.ndarray]]]:
        self.condense()
        summaries = [(key, summary) for key, [summary] in self._parts.items()]
        self._parts.clear()
        self.held = 0
        return summaries


def _iter_groups(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray | slice]]:
    """Yield each distinct key in the batch with the indexes of its rows."""
    if not keys:
        yield (), slice(None)
        return
    indexed_keys = pa.table(batch.select(keys)).append_column(
        "_row", pa.array(np.arange(len(batch)))
    )
    groups = indexed_keys.group_by(keys, use_threads=False).aggregate(
        [("_row", "list")]
    )
    for *key, row_indexes in zip(
        *(groups[name].to_pylist() for name in keys), groups["_row_list"]
    ):
        yield tuple(key), row_indexes.values.to_numpy()


def _merge_summaries(
    summaries: pa.Table, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the summaries' points and weights, sorted so the result does not depend on shuffle order."""
    sorted_summaries = summaries.sort_by(
        [("shard", "ascending"), ("points", "ascending")]
    )
    points = to_matrix(sorted_summaries["points"].combine_chunks(), dimensions)
    return points, to_matrix(sorted_summaries["weights"].combine_chunks(), 1).ravel()


def _keyed_schema(rows: DataFrame, keys: Sequence[str], rest: str) -> StructType:
    return StructType(
        [*(rows.schema[key] for key in keys), *StructType.fromDDL(rest)]
    ).toNullable()
