"""Fit and apply a small cluster model per group of rows, such as per channel.

Models are stored in a DataFrame, so the number of groups is unbounded. If their combined size is within
``MAX_MODEL_VALUES``, they are sent to each task once; otherwise they are joined to the input rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strayflow.kernels.arrays import to_matrix
from strayflow.model import MAX_MODEL_VALUES
from strayflow.operators.bounded import salted_join
from strayflow.operators.measures import (
    Measure,
    nearest_center_in_group,
    nearest_row_center,
)
from strayflow.operators.parsing import parse_records
from strayflow.operators.seeding import seed_groups
from strayflow.storage.scratch import materialize


@dataclass(frozen=True, eq=False)
class GroupModels:
    """Per-group cluster models, stored in ``table`` with at most ``k`` centers for each value of ``keys``."""

    table: DataFrame
    keys: Sequence[str]
    k: int
    dimensions: int

    @classmethod
    def learn(
        cls, vectors: DataFrame, keys: Sequence[str], dimensions: int, k: int, seed: int
    ) -> GroupModels:
        """Fit each group's centers on its own ``features``. Rows with a null key are excluded."""
        models_df = seed_groups(
            vectors.dropna(subset=list(keys)), keys, dimensions, k, seed
        )
        return cls(materialize(models_df, "group-models"), keys, k, dimensions)

    def score(self, vectors: DataFrame, row_id: str) -> DataFrame:
        """Add the ``position`` of and ``distance`` to the nearest center in each row's group; null if there is none."""
        if self._shipped:
            return self._shipped.add_to(vectors)
        centers_df = self.table.select(*self.keys, "packed_centers")
        measure = nearest_row_center(F.col("packed_centers"), self.k, self.dimensions)
        return measure.add_to(
            salted_join(vectors, centers_df, self.keys, "left", row_id)
        ).drop("packed_centers")

    def score_lines(self, lines: DataFrame, column: str, row_id: str) -> DataFrame:
        """Parse and ``score`` the well-formed record lines in ``column``, also adding the group key columns."""
        if self._shipped:
            return parse_records(lines, column, self.keys, self._shipped)
        return self.score(
            parse_records(lines, column, [*self.keys, "features"]), row_id
        ).drop("features")

    @cached_property
    def _shipped(self) -> Measure | None:
        max_groups = MAX_MODEL_VALUES // (self.k * self.dimensions)
        table = (
            self.table.select(*self.keys, "packed_centers")
            .limit(max_groups + 1)
            .toArrow()
        )
        if table.num_rows > max_groups:
            return None
        centers = to_matrix(table["packed_centers"].combine_chunks(), self.dimensions)
        return nearest_center_in_group(
            table.select(list(self.keys)), centers.reshape(-1, self.k, self.dimensions)
        )

    def describe(self, scored_df: DataFrame) -> DataFrame:
        """Summarize non-empty clusters per group: zero-based ``cluster_no``, ``center``, ``records``, SSE ``cost``."""
        stats_df = scored_df.groupBy(*self.keys, "position").agg(
            F.count("*").alias("records"), F.sum(F.col("distance") ** 2).alias("cost")
        )
        return stats_df.join(self.table, list(self.keys)).select(
            *self.keys,
            (
                F.row_number().over(Window.partitionBy(*self.keys).orderBy("position"))
                - 1
            ).alias("cluster_no"),
            F.get("centers", "position").alias("center"),
            "records",
            "cost",
        )
