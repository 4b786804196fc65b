"""Queries that augment, resample and export stored traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strayflow import layout
from strayflow.jobs import export
from strayflow.operators.augment import perturb, replicate
from strayflow.operators.parsing import parse_vectors
from strayflow.operators.sampling import resample, resample_at_rate
from strayflow.plans.inputs import SEED, Inputs, create_output_folder
from strayflow.sinks.objects import ChunkedExport
from strayflow.sinks.text import DEFAULT_CHUNK_LINES
from strayflow.sources.brokers import DEFAULT_TOPIC, FolderBroker
from strayflow.storage.scratch import new_workspace
from strayflow.streaming.running import AVAILABLE_NOW, start_appending


def export_history_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the connection history as headerless record lines, in chunks of bounded size."""
    history_df = Inputs(spark, data_dir).read("connection_history")
    return export.export_connections(
        history_df, create_output_folder(spark, "history-export"), with_ids=True
    ).lines


def augment_and_export(
    spark: SparkSession, data_dir: str, factor: int = 3, seed: int = SEED
) -> DataFrame:
    """Augment the capture files with slightly perturbed copies of each record and export them in chunks."""
    lines_df = Inputs(spark, data_dir).read("record_lines")
    return export.export_augmented(
        lines_df, create_output_folder(spark, "augmented"), factor, seed, with_ids=True
    ).lines


def export_to_object_store(
    spark: SparkSession,
    data_dir: str,
    bucket: str | None = None,
    chunk_lines: int = DEFAULT_CHUNK_LINES,
) -> DataFrame:
    """Upload capture records to storage without rename support, stopping and resuming once; count lines read back."""
    lines_df = Inputs(spark, data_dir).read("record_lines")
    output_dir = new_workspace(spark, "upload")
    target = ChunkedExport(
        bucket or str((output_dir / "bucket").make_folder()), "records"
    )
    for max_chunks in (1, None):
        export.upload_records(
            lines_df, target, f"{output_dir}/rejects", chunk_lines, max_chunks
        )
    return target.read(spark).groupBy("line").agg(F.count("*").alias("copies"))


def keyed_topic_export(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Publish the stored lines to a topic, keyed by source file, and read them back as a consumer."""
    output_dir = create_output_folder(spark, "topic")
    broker = FolderBroker(f"{output_dir}/broker")
    export.send_records(Inputs(spark, data_dir).read("record_lines"), broker, topic)
    received_df = start_appending(
        broker.stream(spark, topic), f"{output_dir}/received", AVAILABLE_NOW
    ).result()
    return received_df.select("topic", "producer_key", "payload")


def resampled_topic_feed(
    spark: SparkSession,
    data_dir: str,
    factor: int = 4,
    producers: int = 8,
    seed: int = SEED,
) -> DataFrame:
    """Randomly oversample the stored traffic by ``factor`` and publish it to a topic under multiple producer keys."""
    output_dir = create_output_folder(spark, "feed")
    broker = FolderBroker(f"{output_dir}/broker")
    lines_df = Inputs(spark, data_dir).read("record_lines").dropna(subset="line")
    export.send_resampled_records(
        lines_df, broker, DEFAULT_TOPIC, factor * lines_df.count(), producers, seed
    )
    received_df = start_appending(
        broker.stream(spark, DEFAULT_TOPIC), f"{output_dir}/received", AVAILABLE_NOW
    ).result()
    return received_df.select("message_id", "topic", "producer_key", "payload")


def perturb_history(
    spark: SparkSession, data_dir: str, factor: int = 2, seed: int = SEED
) -> DataFrame:
    """Replicate the history and perturb its counts and rates, leaving strings, binary flags and nulls unchanged."""
    replicated_df = replicate(
        Inputs(spark, data_dir).read("connection_history"), factor
    )
    keys = ["record_id", "copy_no"]
    return perturb(replicated_df, keys, seed).select(*keys, *layout.LABELLED_FIELDS)


def resample_records(
    spark: SparkSession, data_dir: str, factor: int = 2, seed: int = SEED
) -> DataFrame:
    """Sample the stored lines uniformly with replacement, returning exactly ``factor`` times the input row count."""
    lines_df = Inputs(spark, data_dir).read("record_lines").select("line_id", "line")
    return resample(lines_df, "line_id", factor * lines_df.count(), seed)


def resample_by_rate(
    spark: SparkSession, data_dir: str, rate: float = 0.5, seed: int = SEED
) -> DataFrame:
    """Sample the connection history with replacement at the given rate. The output row count is approximate."""
    sampled_df = resample_at_rate(
        Inputs(spark, data_dir).read("connection_history"), "record_id", rate, seed
    )
    return sampled_df.select(
        "record_id", "copy_no", *layout.ROUTING_FIELDS, layout.LABEL
    )
