"""Approximate nearest neighbour search using Gaussian projections and a chi-square stopping test (Sun et al., 2014).

Gaussians are 2-stable: the squared distance between two vectors after ``m`` projections is their true squared distance
times a chi-square variable with ``m`` degrees of freedom. Candidates are read from a kd-tree in order of projected
distance and scored by exact distance. The search stops once any vector closer than the ``k``-th best would already
have been found with high probability.

The tree's upper levels partition the projected space into *cells*, and large cells are hash-partitioned by id into
*shards* of bounded size. A query first searches one shard of its own cell. The stopping test then determines which
other cells it must be routed to, and those return only results within its ``k``-th best distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from strayflow.llm.frames import CheckpointStore, sample_by_hash, stored
from strayflow.llm.kd_trees import SpacePartitioner, KdTree, squared_norms
from strayflow.operators.bounded import lookup_join

TILE_VALUES = 1 << 22
_SAMPLE_ROWS_PER_CELL = 32
_CELL_KEYS = ["width", "cell"]
_SHARD_KEYS = [*_CELL_KEYS, "shard"]


@dataclass(frozen=True)
class RandomProjection:
    """Projection onto ``count`` Gaussian directions. ``reach`` is the chi-square quantile at which a search stops."""

    count: int
    reach: float
    seed: int = 0

    def directions(self, width: int) -> np.ndarray:
        return np.random.default_rng(self.seed).standard_normal((width, self.count))

    def of(self, embeddings: pa.Array) -> np.ndarray:
        """Project each embedding to a point. The embeddings may have different dimensions."""
        widths = embeddings.value_lengths().to_numpy()
        points = np.empty((len(embeddings), self.count))
        for width in np.unique(widths):
            values = embeddings.filter(widths == width).flatten().to_numpy()
            points[widths == width] = values.reshape(-1, width) @ self.directions(width)
        return points

    def squared_radius(self, point: np.ndarray, distance: float) -> float:
        """Return the squared search radius around a projected ``point`` for vectors within a true ``distance``."""
        # The tolerance ensures that duplicates of the query are found even if rounding shifts their projections.
        return self.reach * (distance + 1e-9 * math.hypot(*point)) ** 2


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    projections: int = 12,
    confidence: float = 0.97,
    seed: int = 0,
    max_sample_rows: int = 1 << 17,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and Euclidean ``score``.

    Both tables need ``vec_id`` and ``embedding``; rows that share an id must be exact duplicates and count once. A true
    neighbour is found with probability at least ``confidence``. Ties go to the smaller id, and a query is not its own
    neighbour. Rows with a null id, and vectors that are null, zero or contain a null or non-finite value, are ignored.
    Only vectors of the same dimension are compared. If either table is empty, the result is empty.

    Cell boundaries are fitted on at most ``max_sample_rows`` rows. They only affect partitioning: all vectors are
    searched regardless of which cell they fall in.
    """
    if k < 1 or projections < 1 or not 0 < confidence < 1:
        raise ValueError(
            "k and projections must be positive, and confidence must lie between 0 and 1"
        )
    vectors = _filter_valid_embeddings(vectors)
    queries = _filter_valid_embeddings(queries).dropDuplicates(["vec_id"])
    projection = RandomProjection(
        projections, chi_square_quantile(confidence, projections), seed
    )
    partitioner = _fit_cells(vectors, projection, max_sample_rows)

    def assign_cells(embeddings: pa.Array) -> pa.Array:
        return pa.array(partitioner.holding(projection.of(embeddings)))

    def find_cells_in_radius(embeddings: pa.Array, bounds: pa.Array) -> pa.Array:
        points_with_bounds = zip(projection.of(embeddings), bounds.to_numpy())
        cells_per_query = (
            partitioner.around(point, projection.squared_radius(point, bound))
            for point, bound in points_with_bounds
        )
        return pa.array(
            [cell_ids.astype(np.int16) for cell_ids in cells_per_query],
            pa.list_(pa.int16()),
        )

    cell = F.arrow_udf(assign_cells, "long")("embedding")
    home_shard = F.pmod(F.xxhash64("vec_id"), "shards")
    with CheckpointStore(vectors.sparkSession, "neighbours") as checkpoints:
        vectors = checkpoints.table(
            _limit_duplicate_vectors(vectors, k + 1).withColumn("cell", cell)
        )
        queries = checkpoints.table(queries.withColumn("home", cell))
        shard_counts = checkpoints.table(
            vectors.groupBy(_CELL_KEYS).agg(_num_tiles().alias("shards"))
        )

        def assign_shards(rows: DataFrame, shard: Column) -> DataFrame:
            return lookup_join(
                rows, shard_counts, _CELL_KEYS, "inner", "vec_id"
            ).withColumn("shard", shard)

        vectors = assign_shards(vectors, home_shard)
        initial_probes = assign_shards(
            queries.withColumns({"cell": F.col("home"), "bound": F.lit(math.inf)}),
            home_shard,
        )
        initial_neighbours = checkpoints.table(
            _search(vectors, initial_probes, k, projection, checkpoints)
        )

        bounds = initial_neighbours.groupBy(F.col("query_id").alias("vec_id"))
        bounds = bounds.agg(F.when(F.count("*") == k, F.max("score")).alias("bound"))
        routed = queries.join(bounds, "vec_id", "left").fillna(math.inf, "bound")
        routing_udf = F.arrow_udf(find_cells_in_radius, "array<short>")
        routed = checkpoints.table(
            routed.withColumn("cells", routing_udf("embedding", "bound"))
        )
        remaining_probes = assign_shards(
            routed.withColumn("cell", F.explode(F.col("cells").cast("array<long>"))),
            _explode_range("shards"),
        )
        remaining_probes = remaining_probes.filter(
            (F.col("cell") != F.col("home")) | (F.col("shard") != home_shard)
        )

        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked = initial_neighbours.union(
            _search(vectors, remaining_probes, k, projection, checkpoints)
        ).withColumn("rank", rank)
        return stored(
            ranked.filter(F.col("rank") <= k).select(
                "query_id", "rank", "vec_id", "score"
            ),
            "neighbours",
        )


def _filter_valid_embeddings(rows: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.abs(value) < math.inf

    rows = rows.dropna(subset="vec_id")
    rows = rows.select(
        F.col("vec_id").cast("long"), "embedding", F.size("embedding").alias("width")
    )
    return rows.filter(
        F.forall("embedding", is_finite)
        & F.exists("embedding", lambda value: value != 0)
    )


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per distinct vector. They win every tie, so no others can be in a result.

    Spark applies the limit in each task before the shuffle, so even a huge group shuffles only a few rows.
    """
    window = Window.partitionBy("fingerprint", "embedding").orderBy("vec_id")
    ranked = vectors.withColumn("fingerprint", F.xxhash64("embedding")).withColumn(
        "place", F.dense_rank().over(window)
    )
    top_ranked = ranked.filter(F.col("place") <= max_copies).withColumn(
        "before", F.lag("place", default=0).over(window)
    )
    return top_ranked.filter(F.col("place") > F.col("before")).select(vectors.columns)


def _fit_cells(
    vectors: DataFrame, projection: RandomProjection, max_sample_rows: int
) -> SpacePartitioner:
    """Fit a partitioner, targeting one shard per cell and at least one cell per core, as the sample size allows."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "point": pa.array(
                        list(projection.of(batch["embedding"])), pa.list_(pa.float64())
                    )
                }
            )

    num_rows, num_tiles = vectors.agg(F.count("*"), F.zeroifnull(_num_tiles())).first()
    target_cells = max(num_tiles, vectors.sparkSession.sparkContext.defaultParallelism)
    max_cells = min(
        max(max_sample_rows // _SAMPLE_ROWS_PER_CELL, 1), np.iinfo(np.int16).max
    )
    depth = min((target_cells - 1).bit_length(), max_cells.bit_length() - 1)
    sample_size = min(_SAMPLE_ROWS_PER_CELL << depth, max_sample_rows)
    sample = sample_by_hash(vectors, "vec_id", sample_size, num_rows, projection.seed)
    [points] = sample.mapInArrow(project, "point array<double>").toArrow().columns
    return SpacePartitioner(
        np.unique(
            points.combine_chunks().flatten().to_numpy().reshape(-1, projection.count),
            axis=0,
        ),
        depth,
    )


def _search(
    vectors: DataFrame,
    visits: DataFrame,
    k: int,
    projection: RandomProjection,
    bench: CheckpointStore,
) -> DataFrame:
    """Return each shard's top ``k`` within the ``bound`` of each query routed to it, batching queries into blocks."""
    block_counts = bench.table(
        visits.groupBy(_SHARD_KEYS).agg(_num_tiles().alias("blocks"))
    )

    def group_by_tile(
        rows: DataFrame, block: Column, *extra_columns: str
    ) -> GroupedData:
        assigned = lookup_join(
            rows, block_counts, _SHARD_KEYS, "inner", "vec_id"
        ).withColumn("block", block)
        columns = [*_SHARD_KEYS, "block", "vec_id", "embedding", *extra_columns]
        return assigned.select(*(F.col(name).alias(name) for name in columns)).groupBy(
            *_SHARD_KEYS, "block"
        )

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(shard) and len(query_block):
            index = ProjectedIndex(*_extract_ids_and_vectors(shard), projection)
            for query_id, query, bound in zip(
                *_extract_ids_and_vectors(query_block), query_block["bound"].to_numpy()
            ):
                ids, distances = index.search(query, query_id, k, bound)
                results.append((np.full(len(ids), query_id), ids, distances))
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    tiles = group_by_tile(vectors, _explode_range("blocks")).cogroup(
        group_by_tile(visits, F.pmod(F.hash("vec_id"), "blocks"), "bound")
    )
    return tiles.applyInArrow(search_shard, "query_id long, vec_id long, score double")


def _num_tiles() -> Column:
    return F.ceil(F.sum("width") / TILE_VALUES)


def _explode_range(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))


def _extract_ids_and_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    return rows["vec_id"].to_numpy(), values.reshape(len(rows), -1).astype(np.float64)


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute a chi-square quantile by bisection on the power series of the CDF."""

    def cdf(x: float) -> float:
        shapes = (degrees / 2 + step for step in range(int(x) + 100))
        return sum(
            math.exp(shape * math.log(x / 2) - x / 2 - math.lgamma(shape + 1))
            for shape in shapes
        )

    low, high = 0.0, 10.0 * degrees + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class ProjectedIndex:
    """In-memory index of one shard's vectors, backed by a kd-tree over their projections."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projection: RandomProjection
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._projection = projection
        self._directions = projection.directions(vectors.shape[1])
        self._tree = KdTree(vectors @ self._directions)

    def search(
        self, query: np.ndarray, query_id: int, k: int, bound: float = math.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and distances within ``bound``, exiting early once the stopping test passes."""
        ids = np.empty(0, np.int64)
        distances = np.empty(0)
        point = query @ self._directions
        for rows, projected_sq_distances in self._tree.outward(point):
            max_distance = distances[-1] if len(ids) == k else bound
            if projected_sq_distances[0] > self._projection.squared_radius(
                point, max_distance
            ):
                break
            exact_distances = np.sqrt(
                squared_norms(self._vectors.take(rows, axis=0) - query)
            )
            candidates = np.flatnonzero(
                (exact_distances <= max_distance) & (self._ids[rows] != query_id)
            )
            if len(candidates):
                ids = np.append(ids, self._ids[rows[candidates]])
                distances = np.append(distances, exact_distances[candidates])
                top_k = np.lexsort((ids, distances))[:k]
                ids, distances = ids[top_k], distances[top_k]
        return ids, distances
