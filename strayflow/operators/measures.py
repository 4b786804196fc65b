"""Columns computed from feature vectors on the executors, one Arrow batch at a time.

A ``Measure`` can be applied to a vector column, or passed to a parser so that lines are decoded and
scored in a single Python UDF call. Either way the model is serialized with the task and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strayflow.kernels import geometry
from strayflow.kernels.arrays import nan_to_null, to_lists, to_mask, to_matrix
from strayflow.model import ClusterModel

SCORE_COLUMNS = ("cluster_id", "distance", "mean_distance", "stddev_distance")
_SCORE_SCHEMA = (
    "cluster_id bigint, distance double, mean_distance double, stddev_distance double"
)
_ROW_CENTER_SCORE_SCHEMA = "position int, distance double"


@dataclass(frozen=True, eq=False)
class Measure:
    """A vectorized computation that produces the columns of ``schema`` from feature vectors.

    ``compute`` receives a matrix of points, the values of ``arguments``, and then the values of ``fields``,
    which come from the parsed record or from other columns of the same row.
    """

    schema: str
    dimensions: int
    compute: Callable[..., dict[str, pa.Array]]
    arguments: tuple[Column, ...] = ()
    fields: tuple[str, ...] = ()

    def of(self, vector_column: Column | str) -> Column:
        """Apply the measure to a vector column and return a struct. Vectors of the wrong length raise an error."""
        compute = self.compute
        dimensions = self.dimensions

        def measure_vectors(vectors, *arguments):
            return as_struct(compute(to_matrix(vectors, dimensions), *arguments))

        return F.arrow_udf(measure_vectors, self.schema)(
            vector_column, *self.arguments, *self.fields
        )

    def add_to(
        self, df: DataFrame, vector_column: Column | str = "features"
    ) -> DataFrame:
        """Append the measure's output columns to ``df``."""
        # Filters are not pushed down through a generator, so a later filter cannot make Spark run the UDF twice.
        return df.select("*", F.inline(F.array(self.of(vector_column))))


def as_struct(columns: Mapping[str, pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def nearest_center(model: ClusterModel) -> Measure:
    """Build a measure that returns the nearest centre, the distance to it, and that cluster's distance statistics.

    Ties go to the lowest id. The statistics are null unless both are finite. If the model has no centres,
    all columns are null.
    """
    return Measure(
        _SCORE_SCHEMA,
        model.dimensions,
        lambda points: _score_points(points, [(model, slice(None))]),
    )


def nearest_center_where(model: ClusterModel, condition: Column) -> Measure:
    """Like ``nearest_center``, but only for rows matching ``condition``. Other rows are skipped and get nulls."""

    def compute(points: np.ndarray, flags: pa.Array) -> dict[str, pa.Array]:
        return _score_points(points, [(model, to_mask(flags))])

    return Measure(_SCORE_SCHEMA, model.dimensions, compute, (condition,))


def nearest_center_by_version(
    models: Mapping[int, ClusterModel], version: Column, dimensions: int
) -> Measure:
    """Like ``nearest_center``, but select the model by each row's ``version``. Unknown versions get nulls."""

    def compute(points: np.ndarray, versions: pa.Array) -> dict[str, pa.Array]:
        known_versions = [key for key in versions.unique().to_pylist() if key in models]
        return _score_points(
            points,
            [(models[key], to_mask(pc.equal(versions, key))) for key in known_versions],
        )

    return Measure(_SCORE_SCHEMA, dimensions, compute, (version,))


def nearest_center_per_model(
    models: Sequence[ClusterModel], dimensions: int
) -> Measure:
    """Build a measure that returns ``scores``, an array of ``nearest_center`` results in model order."""

    def compute(points: np.ndarray) -> dict[str, pa.Array]:
        by_model = pa.concat_arrays(
            [
                as_struct(_score_points(points, [(model, slice(None))]))
                for model in models
            ]
        )
        by_point = by_model.take(
            np.arange(len(by_model)).reshape(len(models), len(points)).T.ravel()
        )
        return {"scores": to_lists(by_point, np.full(len(points), len(models)))}

    return Measure(f"scores array<struct<{_SCORE_SCHEMA}>>", dimensions, compute)


def two_nearest_centers(model: ClusterModel) -> Measure:
    """Build a measure that returns the two nearest centres and their distances. Requires at least two centres."""

    def compute(points: np.ndarray) -> dict[str, pa.Array]:
        first, first_distance = model.nearest(points)
        second, second_distance = model.nearest(points, excluded=first)
        return {
            "cluster_id": pa.array(model.cluster_ids[first]),
            "distance": pa.array(first_distance),
            "neighbor_id": pa.array(model.cluster_ids[second]),
            "neighbor_distance": pa.array(second_distance),
        }

    schema = "cluster_id bigint, distance double, neighbor_id bigint, neighbor_distance double"
    return Measure(schema, model.dimensions, compute)


def nearest_row_center(packed_centers: Column, k: int, dimensions: int) -> Measure:
    """Build a measure that returns the index of, and distance to, the nearest of each row's ``k`` centres.

    Rows where ``packed_centers`` is null get nulls.
    """

    def compute(points: np.ndarray, packed: pa.Array) -> dict[str, pa.Array]:
        centers = to_matrix(packed.drop_null(), dimensions).reshape(-1, k, dimensions)
        return _score_row_centers(points, to_mask(packed.is_valid()), centers)

    return Measure(_ROW_CENTER_SCORE_SCHEMA, dimensions, compute, (packed_centers,))


def nearest_center_in_group(groups: pa.Table, centers: np.ndarray) -> Measure:
    """Like ``nearest_row_center``, for a small number of groups: rows matching ``groups[i]`` use ``centers[i]``."""
    keys = groups.column_names
    group_lookup = groups.append_column("_group", pa.array(np.arange(len(groups))))

    def compute(points: np.ndarray, *fields: pa.Array) -> dict[str, pa.Array]:
        rows = (
            pa.table(list(fields), keys)
            .cast(groups.schema)
            .append_column("_row", pa.array(np.arange(len(points))))
        )
        group_ids = (
            rows.join(group_lookup, keys, use_threads=False)
            .sort_by("_row")["_group"]
            .combine_chunks()
        )
        return _score_row_centers(
            points,
            to_mask(group_ids.is_valid()),
            centers[group_ids.drop_null().to_numpy()],
        )

    return Measure(
        _ROW_CENTER_SCORE_SCHEMA, centers.shape[2], compute, fields=tuple(keys)
    )


def _score_row_centers(
    points: np.ndarray, has_centers: np.ndarray, centers: np.ndarray
) -> dict[str, pa.Array]:
    distances = np.zeros((len(points), centers.shape[1]))
    distances[has_centers] = geometry.distances(points[has_centers, None, :], centers)
    return {
        "position": pa.array(distances.argmin(axis=1), pa.int32(), mask=~has_centers),
        "distance": pa.array(distances.min(axis=1), mask=~has_centers),
    }


def _score_points(
    points: np.ndarray, subsets: Sequence[tuple[ClusterModel, np.ndarray | slice]]
) -> dict[str, pa.Array]:
    """Score each subset of the points with its paired model. Points outside all subsets get nulls."""
    cluster_ids = np.zeros(len(points), np.int64)
    metrics = np.full((3, len(points)), np.nan)
    for model, selector in subsets:
        if model.size:
            positions, distances = model.nearest(points[selector])
            cluster_ids[selector] = model.cluster_ids[positions]
            metrics[:, selector] = (
                distances,
                model.stats.mean[positions],
                model.stats.stddev[positions],
            )
    metrics[1:, ~np.isfinite(metrics[1:]).all(axis=0)] = np.nan
    arrays = [
        pa.array(cluster_ids, mask=np.isnan(metrics[0])),
        *map(nan_to_null, metrics),
    ]
    return dict(zip(SCORE_COLUMNS, arrays))
