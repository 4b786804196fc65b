"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but the last return
the ``documents`` schema. ``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables.
Null and empty texts pass every filter and are packed as a single EOS token; empty input produces no rows. Rows with
a null ``doc_id`` are ignored. Identical rows are kept or dropped together, and any extra columns are passed through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strayflow.llm.decontamination import drop_contaminated
from strayflow.llm.frames import CheckpointStore, stored
from strayflow.llm.near_duplicates import drop_near_duplicates
from strayflow.llm.queries import packing_manifest, read_table
from strayflow.llm.secrets import mask_secrets
from strayflow.llm.toxicity import drop_toxic, fit_severity


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    model = fit_severity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets without dropping documents, and update ``n_chars`` for modified texts."""
    return mask_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their chunks into 4,096-token sequences. Each chunk retains its ``ids``."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with CheckpointStore(spark, "pipeline") as checkpoints:
        for _, stage in filter_stages:
            docs = checkpoints.table(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir), "packed")
