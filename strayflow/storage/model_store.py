"""A versioned model store shared by trainers and detectors."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, fields
from datetime import datetime, timezone
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from strayflow.model import (
    ClusterModel,
    ClusterAggregates,
    DistanceStats,
    Scaling,
    Split,
)
from strayflow.storage.folders import NumberedFolders, as_schema

_FILE_NAME = "model.parquet"
_SCHEMA = """
    committed_at timestamp, delivery_no bigint, stream_id string, batch_id bigint, first_received_at timestamp,
    files array<string>, dimensions int, scaling struct<offset: array<double>, scale: array<double>>,
    clusters array<struct<
        cluster_id: bigint, center: array<double>, weight: double,
        distance_count: double, mean_distance: double, stddev_distance: double,
        records: bigint, anomalies: bigint, accepted: bigint, split_role: string>>
"""


@dataclass(frozen=True)
class TrainingProgress:
    """The input a model version has processed: the latest vector delivery and the latest message batch."""

    delivery_no: int | None = None
    stream_id: str | None = None
    batch_id: int | None = None

    def covers_batch(self, stream_id: str, batch_id: int) -> bool:
        """Check if a batch was already processed. Batch ids reset with a new checkpoint, so the stream must match."""
        return (
            self.batch_id is not None
            and stream_id == self.stream_id
            and batch_id <= self.batch_id
        )


@dataclass(frozen=True)
class TrainingStep:
    """Metadata for the training step that produced a version, including its input ``files``. Not used for scoring."""

    totals: ClusterAggregates
    split: Split | None = None
    first_received_micros: int | None = None
    files: Sequence[str] = ()


@dataclass(frozen=True)
class ModelVersion:
    number: int
    model: ClusterModel
    progress: TrainingProgress = TrainingProgress()


class ModelUpdate(NamedTuple):
    model: ClusterModel
    progress: TrainingProgress
    step: TrainingStep | None = None


class VersionConflictError(RuntimeError):
    """Raised when another writer has committed since the version an update was based on."""


class ModelStore:
    """Stores numbered model versions, one Parquet file per version.

    Centers, statistics, scaling and progress are committed atomically and are immutable. A detector therefore
    never pairs centers with another model's thresholds, and a restarted trainer can resume where it left off.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._versions = NumberedFolders(spark, location, "model_version")
        self._schema = as_schema(_SCHEMA)
        self._newest: ModelVersion | None = None

    def latest(self) -> ModelVersion | None:
        """Return the latest committed version, if any. Once cached, probe for newer versions instead of listing all."""
        cached = self._newest
        if cached is None:
            numbers = self._versions.numbers()
            if not numbers:
                return None
            number = numbers[-1]
        else:
            number = cached.number
            while self._versions.has(number + 1):
                number += 1
        if cached is None or number != cached.number:
            cached = self._newest = self.load(number)
        return cached

    def require_latest(self) -> ModelVersion:
        latest = self.latest()
        if latest is None:
            raise LookupError(f"{self.location} holds no committed model version")
        return latest

    def start_from(self, version: ModelVersion) -> ModelVersion:
        """Initialize the store with ``version`` if it is empty, and return the latest version."""
        return self.latest() or self._write(version, None)

    def commit(
        self,
        model: ClusterModel,
        progress: TrainingProgress | None = None,
        step: TrainingStep | None = None,
        parent: int | None = None,
    ) -> ModelVersion:
        """Commit the next version. ``progress`` defaults to that of the previous version.

        A model derived from version ``parent`` must directly succeed it, or ``VersionConflictError`` is raised.
        """
        latest = self.latest() or ModelVersion(-1, model)
        number = 1 + (latest.number if parent is None else parent)
        try:
            return self._write(
                ModelVersion(number, model, progress or latest.progress), step
            )
        except FileExistsError:
            raise VersionConflictError(
                f"{self.location} has a version {number} already"
            ) from None

    def update(
        self, update_fn: Callable[[ModelVersion], ModelUpdate | None]
    ) -> ModelVersion:
        """Apply ``update_fn`` to the latest version and commit the result, if any. Retry on a version conflict."""
        while True:
            current = self.require_latest()
            update = update_fn(current)
            with suppress(VersionConflictError):
                return self.commit(*update, current.number) if update else current

    def has_history(self) -> bool:
        """Return whether the store contains more than its initial version."""
        return self._versions.has(self.require_latest().number - 1)

    def trained_files(self) -> DataFrame:
        """Return the ``path`` of every training file processed by the versions committed so far."""
        return self._versions.read(self._schema).select(
            F.explode("files").alias("path")
        )

    def load(self, number: int) -> ModelVersion:
        if (cached := self._newest) and cached.number == number:
            return cached
        if not self._versions.has(number):
            raise LookupError(
                f"{self.location} holds no committed model version {number}"
            )
        content = (self._versions.path(number) / _FILE_NAME).read_bytes()
        (record,) = pq.ParquetFile(pa.BufferReader(content)).read().to_pylist()
        progress = TrainingProgress(
            **{field.name: record[field.name] for field in fields(TrainingProgress)}
        )
        return ModelVersion(number, _deserialize_model(record), progress)

    def history(self) -> DataFrame:
        """Return one row per committed version and cluster."""
        return self._versions.read(self._schema).select(
            "model_version",
            "committed_at",
            "delivery_no",
            "batch_id",
            "first_received_at",
            F.inline("clusters"),
        )

    def lifetime_totals(self) -> DataFrame:
        """Return each cluster's latest center and weight, with its counts summed over all versions."""
        return (
            self.history()
            .groupBy("cluster_id")
            .agg(
                *(
                    F.max_by(name, "model_version").alias(name)
                    for name in ("center", "weight")
                ),
                *(
                    F.zeroifnull(F.sum(name)).alias(name)
                    for name in ("records", "anomalies", "accepted")
                ),
            )
        )

    def revivals(self) -> DataFrame:
        """Return ``revived_in`` per version and cluster: the version of its latest revival at that point, or null."""
        cluster_window = Window.partitionBy("cluster_id").orderBy("model_version")
        revived_in = F.max(
            F.when(F.col("split_role") == "revived", F.col("model_version"))
        ).over(cluster_window)
        return self.history().select(
            "model_version", "cluster_id", revived_in.alias("revived_in")
        )

    def clusters(self, number: int) -> DataFrame:
        """Return one row per cluster of a committed version."""
        return self._versions.read(self._schema, [number]).select(F.inline("clusters"))

    def _write(self, version: ModelVersion, step: TrainingStep | None) -> ModelVersion:
        model = version.model
        record = {
            "committed_at": datetime.now(timezone.utc),
            **asdict(version.progress),
            "first_received_at": step and step.first_received_micros,
            "files": step and list(step.files),
            "dimensions": model.dimensions,
            "scaling": model.scaling and asdict(model.scaling),
            "clusters": _serialize_clusters(model, step),
        }
        buffer = pa.BufferOutputStream()
        pq.write_table(
            pa.Table.from_pylist([record], to_arrow_schema(self._schema)), buffer
        )
        self._versions.publish(
            version.number,
            lambda folder: (folder / _FILE_NAME).write_bytes(
                buffer.getvalue().to_pybytes()
            ),
        )
        self._newest = version
        return version


def _serialize_clusters(model: ClusterModel, step: TrainingStep | None) -> list[dict]:
    columns = {
        "cluster_id": model.cluster_ids,
        "center": model.centers,
        "weight": model.weights,
        "distance_count": model.stats.count,
        "mean_distance": np.where(np.isnan(model.stats.mean), None, model.stats.mean),
        "stddev_distance": np.where(
            np.isnan(model.stats.stddev), None, model.stats.stddev
        ),
    }
    if step is not None:
        totals = step.totals
        columns.update(
            records=totals.records, anomalies=totals.anomalies, accepted=totals.accepted
        )
        columns["split_role"] = model.split_roles(step.split)
    return [dict(zip(columns, values)) for values in zip(*columns.values())]


def _deserialize_model(record: dict) -> ClusterModel:
    def get_column(name: str, dtype: type = np.float64) -> np.ndarray:
        return np.array([cluster[name] for cluster in record["clusters"]], dtype)

    scaling = record["scaling"]
    return ClusterModel(
        get_column("cluster_id", np.int64),
        get_column("center").reshape(-1, record["dimensions"]),
        get_column("weight"),
        DistanceStats(
            get_column("distance_count"),
            get_column("mean_distance"),
            get_column("stddev_distance"),
        ),
        scaling and Scaling(np.array(scaling["offset"]), np.array(scaling["scale"])),
    )
