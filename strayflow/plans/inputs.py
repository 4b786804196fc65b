"""Input loading and setup helpers shared by the queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strayflow import layout
from strayflow.jobs.models import compute_model_statistics
from strayflow.model import ClusterModel
from strayflow.operators.features import with_features
from strayflow.operators.parsing import parse_vectors
from strayflow.operators.scoring import judge_lines, score_lines, score_vectors
from strayflow.sources.tables import Tables
from strayflow.storage.model_store import ModelStore, ModelVersion
from strayflow.storage.scratch import new_workspace

SEED = 42


class Inputs(Tables):
    """Parsed, scored and classified views of the tables in a data directory."""

    def history_vectors(self) -> DataFrame:
        return with_features(self.read("connection_history"))

    def training_vectors(self) -> DataFrame:
        return parse_vectors(self.read("training_lines"))

    def scored_history(
        self, model: ClusterModel, labelled_only: bool = False
    ) -> DataFrame:
        vectors_df = self.history_vectors()
        return score_vectors(
            vectors_df.dropna(subset=layout.LABEL) if labelled_only else vectors_df,
            model,
        )

    def scored_messages(
        self, model: ClusterModel, extra_fields: Sequence[str] = ()
    ) -> DataFrame:
        return score_lines(
            self.read("traffic_messages"),
            "payload",
            model,
            [*layout.ROUTING_FIELDS, *extra_fields],
        )

    def judged_messages(self, multiplier: float) -> DataFrame:
        return judge_lines(
            self.read("traffic_messages"), "payload", self.deployed_model(), multiplier
        )

    def judged_stream(self, multiplier: float) -> DataFrame:
        return judge_lines(
            self.stream("traffic_messages"),
            "payload",
            self.deployed_model(),
            multiplier,
        )

    def model_measured_on_history(self) -> ClusterModel:
        return compute_model_statistics(self.centers(), self.read("connection_history"))


def create_output_folder(spark: SparkSession, purpose: str) -> str:
    return str(new_workspace(spark, purpose))


def create_model_store(
    spark: SparkSession, base_dir: str, initial_model: ClusterModel
) -> ModelStore:
    """Create a model store under ``base_dir`` with ``initial_model`` as version 0."""
    store = ModelStore(spark, f"{base_dir}/models")
    store.start_from(ModelVersion(0, initial_model))
    return store
