"""Queries that train models from streaming deliveries or batch tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strayflow import layout
from strayflow.functions.numeric import zero_below_floor
from strayflow.jobs.models import bootstrap_model, learn_from_history
from strayflow.jobs.release import retrain_and_release
from strayflow.model import ClusterModel, Decay
from strayflow.operators import kmeans
from strayflow.operators.bounded import create_cluster_df, create_local_df
from strayflow.operators.group_models import GroupModels
from strayflow.operators.measures import nearest_center
from strayflow.operators.parsing import validate_vectors
from strayflow.operators.scoring import classify
from strayflow.operators.totals import cluster_totals
from strayflow.plans.inputs import SEED, Inputs, create_output_folder
from strayflow.reports.drift import delivery_fit
from strayflow.storage.model_store import ModelStore, ModelVersion
from strayflow.streaming.running import AVAILABLE_NOW


def kmeans_update(
    spark: SparkSession, data_dir: str, decays: Sequence[float] = (0.0, 0.5)
) -> DataFrame:
    """Return the deployed model's clusters after one update on all training vectors, for each decay factor."""
    inputs = Inputs(spark, data_dir)
    deployed_model = inputs.centers()
    totals = cluster_totals(inputs.training_vectors(), deployed_model)

    def apply_update(decay: float) -> DataFrame:
        model = deployed_model.absorb(totals, decay)
        split = model.due_split()
        clusters = create_cluster_df(
            spark,
            model.split(split),
            "vectors bigint, split_role string",
            totals.records,
            model.split_roles(split),
        )
        return clusters.withColumn("decay", F.lit(float(decay)))

    updates = reduce(DataFrame.union, map(apply_update, decays))
    return updates.select(
        "decay", "cluster_id", "vectors", "center", "weight", "split_role"
    )


def bootstrap_model_from_history(
    spark: SparkSession, data_dir: str, iterations: int = 5
) -> DataFrame:
    """Refit the deployed centres on history, and write the model and the statistics file for a detector."""
    inputs = Inputs(spark, data_dir)
    output_dir = create_output_folder(spark, "bootstrap")
    version = bootstrap_model(
        inputs.read("connection_history"), inputs.centers(), iterations, output_dir
    )
    return _read_committed_clusters(ModelStore(spark, f"{output_dir}/models"), version)


def retrain_and_release_model(
    spark: SparkSession,
    data_dir: str,
    iterations: int = 5,
    multiplier: float = 2.0,
    output: str | None = None,
) -> DataFrame:
    """Retrain the latest release on normal historical traffic, and release it only if it makes fewer errors."""
    inputs = Inputs(spark, data_dir)
    output_dir = output or create_output_folder(spark, "release")
    store = ModelStore(spark, f"{output_dir}/models")
    store.start_from(
        inputs.releases().newest()
        or ModelVersion(0, ClusterModel.empty(layout.DIMENSIONS))
    )
    history = inputs.read("connection_history")
    lines = inputs.read("record_lines")
    report = retrain_and_release(
        store, history, lines, output_dir, iterations, multiplier
    )
    return report.withColumns(zero_below_floor("threshold"))


def kmeans_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the deployed model on the training vectors until convergence, and report per-iteration metrics."""
    inputs = Inputs(spark, data_dir)
    model, iteration_log = kmeans.refit_until_converged(
        inputs.training_vectors(), inputs.centers()
    )
    ModelStore(spark, create_output_folder(spark, "models")).commit(model)
    columns = (
        [getattr(iteration, name) for iteration in iteration_log]
        for name in kmeans.Iteration._fields
    )
    schema = "round_no int, cost double, used_clusters bigint, moved bigint"
    return create_local_df(spark, schema, [range(1, len(iteration_log) + 1), *columns])


def trimmed_kmeans(
    spark: SparkSession, data_dir: str, iterations: int = 3, multiplier: float = 3.0
) -> DataFrame:
    """Refit the deployed centres on history, excluding outliers so that the centres model normal traffic."""
    inputs = Inputs(spark, data_dir)
    model, totals = kmeans.refit_trimmed(
        inputs.history_vectors(), inputs.centers(), iterations, multiplier
    )
    return create_cluster_df(
        spark, model, "kept bigint, trimmed bigint", totals.accepted, totals.anomalies
    ).drop("weight")


def cluster_count_sweep(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (10, 25, 50, 100),
    seed: int = SEED,
) -> DataFrame:
    """Fit a model on the training vectors for each k in ``sizes`` to help choose the number of clusters."""
    vectors = Inputs(spark, data_dir).training_vectors()
    models = kmeans.sweep_model_sizes(vectors, layout.DIMENSIONS, sizes, seed)
    sweep_results = create_local_df(
        spark,
        "k int, vectors bigint, centers array<array<double>>, cost double, mean_distance double",
        [
            sizes,
            [int(model.weights.sum()) for model in models],
            [model.centers.tolist() for model in models],
            [model.stats.cost for model in models],
            [model.stats.overall_mean for model in models],
        ],
    )
    return sweep_results.filter("vectors > 0")


def per_channel_models(
    spark: SparkSession, data_dir: str, k: int = 4, seed: int = SEED
) -> DataFrame:
    """Train a small model per protocol and service pair, so rare services are scored against their own baseline."""
    vectors = Inputs(spark, data_dir).history_vectors()
    models = GroupModels.learn(
        vectors, layout.ROUTING_FIELDS, layout.DIMENSIONS, k, seed
    )
    return models.describe(models.score(vectors, "record_id")).withColumns(
        zero_below_floor("cost")
    )


def training_delivery_audit(
    spark: SparkSession, data_dir: str, multiplier: float = 2.0
) -> DataFrame:
    """Audit each delivery against the deployed model before training, since one bad delivery can corrupt the model."""
    inputs = Inputs(spark, data_dir)
    model = inputs.deployed_model()
    validated = validate_vectors(
        inputs.read("training_lines"), measure=nearest_center(model)
    )
    return delivery_fit(classify(validated, multiplier), model)


def _read_committed_clusters(store: ModelStore, version: ModelVersion) -> DataFrame:
    stat_columns = zero_below_floor("mean_distance", "stddev_distance")
    return (
        store.clusters(version.number)
        .withColumns(stat_columns)
        .select("cluster_id", "center", "weight", *stat_columns)
    )
