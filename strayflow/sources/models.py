"""Load models from tables with one row per cluster."""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strayflow import layout
from strayflow.functions.numeric import is_vector
from strayflow.kernels.arrays import to_matrix
from strayflow.model import MAX_MODEL_VALUES, ClusterModel, DistanceStats
from strayflow.operators.bounded import collect_bounded
from strayflow.storage.model_store import ModelVersion, TrainingProgress

CENTERS_SCHEMA = "cluster_id bigint, center array<double>, weight double"
RELEASE_LOG_SCHEMA = (
    "model_version bigint, last_delivery_no bigint, committed_at timestamp"
)
RELEASE_CLUSTERS_SCHEMA = f"model_version bigint, {CENTERS_SCHEMA}, mean_distance double, stddev_distance double"

_MAX_RELEASES = 1_000_000
_log = logging.getLogger(__name__)


def is_valid_center(dimensions: int) -> Column:
    """Check that a row has ``dimensions`` finite coordinates and a finite, non-negative weight."""
    return is_vector("center", dimensions) & F.expr(
        "(weight >= 0 AND weight < double('inf')) IS TRUE"
    )


def read_model(
    clusters: DataFrame, dimensions: int = layout.DIMENSIONS
) -> ClusterModel:
    """Load a model from a table of ``cluster_id``, ``center``, ``weight`` and optional distance statistics.

    Rows that fail ``is_valid_center`` are logged and skipped; they are never truncated or padded.
    """
    return _to_model(_fetch_clusters(clusters, dimensions), dimensions)


def read_model_pages(
    clusters: DataFrame, dimensions: int = layout.DIMENSIONS
) -> Iterator[ClusterModel]:
    """Like ``read_model``, but paginate a table of any size by cluster id, yielding one size-limited model per page."""
    page_size = MAX_MODEL_VALUES // dimensions
    remaining_df = clusters
    while True:
        table = _fetch_clusters(
            remaining_df.orderBy("cluster_id").limit(page_size), dimensions
        )
        yield _to_model(table, dimensions)
        if table.num_rows < page_size:
            return
        remaining_df = clusters.filter(
            F.col("cluster_id") > pc.max(table["cluster_id"]).as_py()
        )


def attach_statistics(model: ClusterModel, statistics: DataFrame) -> ClusterModel:
    """Return the model with each cluster's ``mean_distance`` and ``stddev_distance`` from ``statistics``."""
    stats_df = statistics.select("cluster_id", "mean_distance", "stddev_distance")
    return model.with_stats(
        _aligned_stats(
            collect_bounded(stats_df, MAX_MODEL_VALUES, "statistics rows"), model
        )
    )


class Release(NamedTuple):
    model_version: int
    last_delivery_no: int
    committed_micros: int


class ModelReleases:
    """Reads model versions from two tables maintained by another job: a release log and each version's clusters.

    A version is committed once its log entry has a ``committed_at``. Every call re-reads the tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        log: str,
        clusters: str,
        dimensions: int = layout.DIMENSIONS,
    ) -> None:
        self._spark = spark
        self._log = log
        self._clusters = clusters
        self.dimensions = dimensions

    def committed(self) -> list[Release]:
        """Return the committed releases in ascending version order."""
        log = (
            self._spark.read.schema(RELEASE_LOG_SCHEMA)
            .parquet(self._log)
            .dropna(subset="committed_at")
        )
        releases = log.select(
            "model_version", "last_delivery_no", F.unix_micros("committed_at")
        )
        return sorted(
            Release(*row.values())
            for row in collect_bounded(releases, _MAX_RELEASES, "versions").to_pylist()
        )

    def pages(
        self, versions: Sequence[int], max_versions: float = math.inf
    ) -> list[list[int]]:
        """Split ``versions`` into pages that ``models`` can load in one call. Always returns at least one page."""
        counts = collect_bounded(
            self._rows_of(versions).groupBy("model_version").count(),
            _MAX_RELEASES,
            "versions",
        )
        rows_by_version = dict(zip(*counts.to_pydict().values()))
        max_rows = MAX_MODEL_VALUES // self.dimensions
        pages, page_rows = [[]], 0
        for version in versions:
            if pages[-1] and (
                page_rows + rows_by_version.get(version, 0) > max_rows
                or len(pages[-1]) >= max_versions
            ):
                pages.append([])
                page_rows = 0
            pages[-1].append(version)
            page_rows += rows_by_version.get(version, 0)
        return pages

    def successions(self, max_versions: int) -> Iterator[dict[int, ClusterModel]]:
        """Yield pages of committed, non-empty models. Each page starts with the last model of the previous page."""
        overlap = {}
        for page in self.pages(
            [release.model_version for release in self.committed()], max_versions
        ):
            models = overlap | {
                version: model
                for version, model in self.models(page).items()
                if model.size
            }
            yield models
            overlap = dict(list(models.items())[-1:])

    def models(self, versions: Collection[int]) -> dict[int, ClusterModel]:
        """Load the given model versions. Their combined size must not exceed the limit for a single model."""
        table = _fetch_clusters(self._rows_of(versions), self.dimensions)
        return {
            version: _to_model(
                table.filter(pc.equal(table["model_version"], version)), self.dimensions
            )
            for version in versions
        }

    def newest(self) -> ModelVersion | None:
        """Return the highest committed version, if any, in a form that can initialize a ``ModelStore``."""
        if not (releases := self.committed()):
            return None
        version, last_delivery_no, _ = releases[-1]
        return ModelVersion(
            version, self.models([version])[version], TrainingProgress(last_delivery_no)
        )

    def _rows_of(self, versions: Collection[int]) -> DataFrame:
        clusters = self._spark.read.schema(RELEASE_CLUSTERS_SCHEMA).parquet(
            self._clusters
        )
        return clusters.filter(
            f"model_version IN ({', '.join(f'{version:d}L' for version in versions) or 'NULL'})"
        )


def release_timeline(releases: Sequence[Release]) -> list[Release]:
    """Return the releases that were the highest version at the time of their commit, in commit order."""
    timeline: list[Release] = []
    for release in sorted(
        releases, key=lambda release: (release.committed_micros, -release.model_version)
    ):
        if not timeline or release.model_version > timeline[-1].model_version:
            timeline.append(release)
    return timeline


def _fetch_clusters(clusters: DataFrame, dimensions: int) -> pa.Table:
    """Collect cluster rows to the driver, setting ``center`` to null for invalid rows."""
    validated_df = clusters.withColumn(
        "center", F.when(is_valid_center(dimensions), F.col("center"))
    )
    return collect_bounded(
        validated_df, MAX_MODEL_VALUES // dimensions, "cluster centres"
    )


def _to_model(table: pa.Table, dimensions: int) -> ClusterModel:
    if table["center"].null_count:
        invalid_ids = table.filter(table["center"].is_null())["cluster_id"].to_pylist()
        _log.warning(
            "set aside clusters %s: not %d finite numbers with a valid weight",
            invalid_ids,
            dimensions,
        )
    table = table.filter(table["center"].is_valid()).sort_by("cluster_id")
    model = ClusterModel(
        table["cluster_id"].to_numpy().astype(np.int64),
        to_matrix(table["center"].combine_chunks(), dimensions),
        table["weight"].to_numpy().astype(np.float64),
        DistanceStats.unknown(table.num_rows),
    )
    return (
        model.with_stats(_aligned_stats(table, model))
        if "mean_distance" in table.column_names
        else model
    )


def _aligned_stats(table: pa.Table, model: ClusterModel) -> DistanceStats:
    """Align stored statistics with the model's clusters. They have no count, so the cluster weight is used instead."""
    indices = pc.index_in(
        pa.array(model.cluster_ids, pa.int64()), table["cluster_id"].cast(pa.int64())
    )
    mean, stddev = (
        table[name].take(indices).to_numpy()
        for name in ("mean_distance", "stddev_distance")
    )
    is_valid = np.isfinite(mean) & np.isfinite(stddev)
    return DistanceStats(
        model.weights * is_valid,
        np.where(is_valid, mean, np.nan),
        np.where(is_valid, stddev, np.nan),
    )
