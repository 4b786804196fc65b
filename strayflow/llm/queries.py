"""Predefined corpus queries. Each applies one operator to a whole table in a data directory and summarizes the output."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strayflow.llm.decontamination import find_leaks
from strayflow.llm.extraction import extract_main_text, train_labeller
from strayflow.llm.near_duplicates import similarity_classes
from strayflow.llm.neighbours import find_nearest_neighbours
from strayflow.llm.packing import pack_documents
from strayflow.llm.repeats import remove_repeats
from strayflow.llm.scoring import score_documents
from strayflow.llm.secrets import RULES, SecretScanner, scan_secrets
from strayflow.llm.toxicity import fit_severity, predict_severity

TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def packing_manifest(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = 4096,
    end_id: int = 2,
) -> DataFrame:
    """Return the sequence and offset of each document piece, with its token ``ids`` and their checksum."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    packed = pack_documents(docs, tokenizer_file, capacity, end_id)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token training sequences. Returns one row per piece, with a checksum of its ids."""
    return packing_manifest(read_table(spark, data_dir, "documents")).drop("ids")


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 400
) -> DataFrame:
    """Remove repeated passages, reporting the bytes and spans removed per document and a hash of the remaining text."""
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return remove_repeats(read_table(spark, data_dir, "documents"), min_bytes).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component of near-duplicates."""
    return similarity_classes(read_table(spark, data_dir, "documents"))


def language_model_scores(
    spark: SparkSession, data_dir: str, folds: int = 7, held_out_fold: int = 2
) -> DataFrame:
    """Score all documents with language models trained on every fold except ``held_out_fold``."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=fold == held_out_fold
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from every page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, train_labeller(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report where the leaked passages occur."""
    doc_leaks = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    num_items = F.size("leaks").cast("long")
    return doc_leaks.select(
        "doc_id",
        (num_items > 0).alias("contaminated"),
        num_items.alias("n_items"),
        "leaks",
    )


def toxicity_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity severity model on the labelled documents, then score all documents."""
    docs = read_table(spark, data_dir, "documents")
    return predict_severity(
        docs, fit_severity(docs, read_table(spark, data_dir, "labels"))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by rule, a hash of the rule spans, and all rule and entropy-scan spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [rule.kind for rule in RULES]
    return scan_secrets(
        read_table(spark, data_dir, "documents"), SecretScanner(whole_matches=True)
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
