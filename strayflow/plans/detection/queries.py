"""Queries that run anomaly detection on the live stream and on stored traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strayflow import layout
from strayflow.functions import verdicts
from strayflow.functions.clock import MINUTE
from strayflow.functions.numeric import zero_below_floor
from strayflow.jobs.models import learn_normal_traffic
from strayflow.jobs.verdicts import VerdictTable, classify_lines, compact_archive
from strayflow.model import NOISE_FLOOR, ClusterModel
from strayflow.operators.features import with_vector_features
from strayflow.operators.group_models import GroupModels
from strayflow.operators.kmeans import init_model_from_first_vectors, refit
from strayflow.operators.scoring import (
    classify,
    judge_lines,
    deduplicate_messages,
    score_vectors,
    score_vectors_by_page,
    with_statistics,
)
from strayflow.operators.statistics import distance_statistics
from strayflow.plans.inputs import SEED, Inputs, create_output_folder
from strayflow.reports.feed import reconcile_sinks
from strayflow.sinks.text import SlotArchive
from strayflow.sources.models import attach_statistics, read_model_pages
from strayflow.storage.model_store import ModelStore
from strayflow.streaming.drill import FaultInjectionSink, run_recovery_drill
from strayflow.streaming.running import AVAILABLE_NOW, NO_DELAY_TRIGGER

_VERDICT_COLUMNS = ("cluster_id", "distance", "threshold", "verdict")
_MIN_BATCHES = 3


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete historical connection to its nearest center and compute the distance to it."""
    inputs = Inputs(spark, data_dir)
    vectors_df = inputs.history_vectors().select("record_id", "features")
    scored_df = score_vectors_by_page(
        vectors_df, read_model_pages(inputs.read("cluster_centers"))
    )
    return scored_df.select("record_id", "cluster_id", "distance")


def classify_stored_records(
    spark: SparkSession,
    data_dir: str,
    multiplier: float = 0.0,
    output: str | None = None,
) -> DataFrame:
    """Run the detector as a batch job over the capture files and write a verdict table."""
    inputs = Inputs(spark, data_dir)
    output_dir = output or create_output_folder(spark, "verdicts")
    table = classify_lines(
        inputs.read("record_lines"), inputs.deployed_model(), output_dir, multiplier
    )
    return table.accepted.drop("file_name")


def compact_verdict_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive verdicts as text, one directory per five-minute window, then compact the archive into one table."""
    output_dir = create_output_folder(spark, "archive")
    archive = SlotArchive(spark, f"{output_dir}/text", 5 * MINUTE)
    archive.write(Inputs(spark, data_dir).judged_messages(multiplier=0))
    return compact_archive(archive.read(), "batch_start", f"{output_dir}/compact")


def scaled_feature_detector(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    multiplier: float = 2.0,
    seed: int = SEED,
    min_size: float = 0.1,
) -> DataFrame:
    """Train on normal history, standardizing features so byte counts do not dominate, and classify capture files."""
    inputs = Inputs(spark, data_dir)
    store = ModelStore(spark, create_output_folder(spark, "models"))
    learn_normal_traffic(inputs.read("connection_history"), store, k, seed, min_size)
    version = ModelStore(spark, store.location).require_latest()
    classified_df = judge_lines(
        inputs.read("record_lines"),
        "line",
        version.model,
        multiplier,
        fields=[layout.LABEL],
    )
    return classified_df.select("line_id", layout.LABEL, *_VERDICT_COLUMNS)


def per_channel_detection(
    spark: SparkSession,
    data_dir: str,
    k: int = 4,
    multiplier: float = 2.0,
    seed: int = SEED,
) -> DataFrame:
    """Classify each live message using centers and thresholds fitted on its channel's history."""
    inputs = Inputs(spark, data_dir)
    channel_cols = layout.ROUTING_FIELDS
    history_df = inputs.history_vectors()
    models = GroupModels.learn(history_df, channel_cols, layout.DIMENSIONS, k, seed)
    stats_df = distance_statistics(
        models.score(history_df, "record_id"), [*channel_cols, "position"]
    )
    live_df = models.score_lines(
        inputs.read("traffic_messages"), "payload", "message_id"
    )
    scored_df = with_statistics(
        live_df, stats_df, [*channel_cols, "position"], "message_id"
    )
    classified_df = classify(deduplicate_messages(scored_df), multiplier, NOISE_FLOOR)
    return classified_df.select(
        "message_id", *channel_cols, "distance", "threshold", "verdict"
    )


def embedding_outliers(
    spark: SparkSession,
    data_dir: str,
    dimensions: int = 64,
    k: int = 8,
    iterations: int = 3,
) -> DataFrame:
    """Cluster a table of embeddings and flag outliers. The method is not specific to traffic records."""
    vectors_df = with_vector_features(
        Inputs(spark, data_dir).read("embeddings"), "embedding", dimensions
    )
    model = refit(
        vectors_df,
        init_model_from_first_vectors(vectors_df, "vec_id", dimensions, k),
        iterations,
    )
    classified_df = classify(
        score_vectors(vectors_df, model), multiplier=2, tolerance=NOISE_FLOOR
    )
    return classified_df.withColumns(zero_below_floor("distance", "threshold")).select(
        "vec_id", *_VERDICT_COLUMNS
    )
