"""Toxicity severity scoring using ordinal regression on hashed word and prefix features."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strayflow.llm.frames import (
    CheckpointStore,
    sample_by_hash,
    select_id_and_text,
    drop_null_ids,
    repartition_texts,
)
from strayflow.llm.ordinal import (
    SparseRows,
    exceedance_probabilities,
    fit_cumulative_link,
)
from strayflow.llm.texts import TextBuffer
from strayflow.llm.vectorized import mix64, lengths_to_segment_ids
from strayflow.llm.workers import releasing_memory
from strayflow.operators.bounded import collect_bounded
from strayflow.operators.partitions import spread

FEATURE_BITS = 22
MAX_GRADES = 32
_STEM_BYTES = (4, 6)
_WORD_BYTES = np.array([chr(byte).isalnum() or byte > 0x7F for byte in range(256)])
_TYPICAL_WORDS, _DAMPING_WORDS = 300, 50
_MIN_DOCUMENTS, _MIN_EVIDENCE = 3, 4.0


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with ``weights`` for hashed ``features`` and a threshold between adjacent ascending ``grades``."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str = "toxic",
    max_rows_per_grade: int = 10_000,
    max_entries: int = 4_000_000,
    penalty: float = 0.3,
) -> SeverityModel:
    """Fit a severity model on the documents in ``labels`` (``doc_id`` and a numeric grade, higher is more severe).

    Training uses a stratified sample based on the id hash: at most ``max_rows_per_grade`` documents per grade,
    further capped at ``max_entries`` feature values in total. Exact duplicates are removed, and rows are reweighted
    to match the original grade distribution. Null and NaN grades are ignored. If there is only one grade, the model
    always predicts it; if there are none, it predicts 0.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(grade_column).cast("double").alias("grade")
    ).dropna()
    grade_counts = collect_bounded(
        valid_labels.groupBy("grade").count(), MAX_GRADES, "severity grades"
    )
    count_by_grade = dict(
        zip(grade_counts["grade"].to_pylist(), grade_counts["count"].to_pylist())
    )
    grade_samples = [
        sample_by_hash(
            valid_labels.filter(F.col("grade") == grade),
            "doc_id",
            max_rows_per_grade,
            count,
        )
        for grade, count in count_by_grade.items()
    ]
    sampled_labels = reduce(DataFrame.union, grade_samples, valid_labels.limit(0))

    with CheckpointStore(docs.sparkSession, "severity") as checkpoints:
        sampled_docs = spread(select_id_and_text(docs)).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        features_udf = F.arrow_udf(
            _extract_feature_lists, "array<struct<feature: int, value: float>>"
        )
        key = F.xxhash64("text", "grade").alias("key")
        sample_df = sampled_docs.select(
            key, "grade", features_udf(F.make_valid_utf8("text")).alias("entries")
        )
        table = _select_features(checkpoints.table(sample_df), max_entries)

    grades, levels, sample_counts = np.unique(
        table["grade"].to_numpy(), return_inverse=True, return_counts=True
    )
    if len(grades) < 2:
        return SeverityModel(
            grades if len(grades) else np.zeros(1),
            np.empty(0),
            np.empty(0, int),
            np.empty(0),
        )
    entries = table["entries"].combine_chunks()
    features, columns = np.unique(
        entries.flatten().field("feature").to_numpy(), return_inverse=True
    )
    rows = lengths_to_segment_ids(entries.value_lengths().to_numpy())
    values = entries.flatten().field("value").to_numpy()
    sample_weights = (
        np.array([count_by_grade[grade] for grade in grades]) / sample_counts
    )[levels]
    matrix = SparseRows(rows, columns, values, len(levels))
    weights, thresholds = fit_cumulative_link(
        matrix, len(features), levels, sample_weights / sample_weights.min(), penalty
    )
    return SeverityModel(
        grades, thresholds, features[weights != 0], weights[weights != 0]
    )


def _select_features(sample_df: DataFrame, max_entries: int) -> pa.Table:
    """Select grade-related features by score test and collect deduplicated rows, up to ``max_entries`` values."""
    mean, variance = sample_df.agg(F.avg("grade"), F.var_pop("grade")).first()
    covariation = F.sum(F.col("value") * (F.col("grade") - F.lit(mean)))
    significant_df = (
        sample_df.select("grade", F.inline("entries"))
        .groupBy("feature")
        .agg(
            F.count("*").alias("documents"),
            F.try_divide(covariation**2, F.sum(F.col("value") ** 2)).alias("link"),
        )
        .filter(
            (F.col("documents") >= _MIN_DOCUMENTS)
            & (F.col("link") >= F.lit(variance) * _MIN_EVIDENCE**2)
        )
    )
    selected_features = collect_bounded(
        significant_df.select("feature"), 1 << FEATURE_BITS, "features"
    )["feature"].combine_chunks()

    def filter_features(entries: pa.Array) -> pa.Array:
        mask = pc.is_in(entries.flatten().field("feature"), selected_features).to_numpy(
            zero_copy_only=False
        )
        offsets = np.searchsorted(
            lengths_to_segment_ids(entries.value_lengths().to_numpy())[mask],
            np.arange(len(entries) + 1),
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), entries.flatten().filter(mask)
        )

    filter_udf = F.arrow_udf(filter_features, sample_df.schema["entries"].dataType)
    filtered_df = sample_df.withColumn("entries", filter_udf("entries"))
    sizes = (
        filtered_df.select("key", F.size("entries").alias("size"))
        .toArrow()
        .sort_by("key")
    )
    row_limit = int(
        np.searchsorted(
            np.cumsum(sizes["size"].to_numpy(), dtype=np.int64), max_entries, "right"
        )
    )
    if row_limit < sizes.num_rows:
        filtered_df = filtered_df.filter(F.col("key") < sizes["key"][row_limit].as_py())
    table = filtered_df.toArrow()
    return table.take(np.unique(table["key"].to_numpy(), return_index=True)[1])


def predict_severity(
    docs: DataFrame, model: SeverityModel, reject_at: float = 0.5
) -> DataFrame:
    """Return each document's expected ``severity``, per-grade ``probabilities`` and ``toxic`` flag.

    A document is toxic if its severity is at least ``reject_at``. Null or empty text has no features, so it gets the
    model's baseline prediction. Duplicate input rows are preserved.
    """
    scored_df = repartition_texts(docs).select(
        "doc_id", _build_prediction_column(docs.sparkSession, model).alias("rating")
    )
    is_toxic = F.col("rating.severity") >= reject_at
    return scored_df.select(
        "doc_id", is_toxic.alias("toxic"), "rating.severity", "rating.probabilities"
    )


def drop_toxic(
    docs: DataFrame, model: SeverityModel, reject_at: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` whose expected severity is below ``reject_at``."""
    return spread(drop_null_ids(docs)).filter(
        _build_prediction_column(docs.sparkSession, model)["severity"] < reject_at
    )


def _build_prediction_column(spark: SparkSession, model: SeverityModel) -> Column:
    broadcast_weights = spark.sparkContext.broadcast((model.features, model.weights))
    grades = model.grades
    thresholds = model.thresholds

    @releasing_memory
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        weights.put(*broadcast_weights.value)
        for batch in batches:
            scores = np.concatenate(
                [features.times(weights) for features in extract_text_features(batch)]
            )
            probs = -np.diff(
                exceedance_probabilities(scores, thresholds), prepend=1, append=0
            )
            prob_lists = pa.FixedSizeListArray.from_arrays(
                probs.ravel(), len(grades)
            ).cast(pa.list_(pa.float64()))
            yield pa.StructArray.from_arrays(
                [probs @ grades, prob_lists], ["severity", "probabilities"]
            )

    predict_udf = F.arrow_udf(
        predict_batches, "severity double, probabilities array<double>"
    )
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter or push it below the repartition.
    return predict_udf.asNondeterministic()(F.make_valid_utf8("text"))


def extract_text_features(column: pa.Array) -> Iterator[SparseRows]:
    """Yield hashed features for each chunk of texts: lowercased words, plus prefixes to approximate stemming.

    Values are log-scaled term frequencies normalized by the square root of the text length. This keeps a single
    offensive word in a long document, or the sum of many weak signals, from dominating the score.
    """
    for chunk_slice, _ in TextBuffer.of(column).chunks():
        texts = TextBuffer.of(pc.utf8_lower(column[chunk_slice]))
        words = texts.runs(_WORD_BYTES[texts.data])
        word_counts = np.diff(words.bounds)
        word_row_ids = lengths_to_segment_ids(word_counts)
        row_ids = [word_row_ids]
        hashes = [texts.hashes(words.starts, words.lengths)]
        for stem_length in _STEM_BYTES:
            long_word_indices = np.flatnonzero(words.lengths > stem_length)
            row_ids.append(word_row_ids[long_word_indices])
            hashes.append(
                mix64(
                    texts.hashes(
                        words.starts[long_word_indices],
                        np.full(len(long_word_indices), stem_length),
                    )
                )
            )
        feature_ids = (np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)).view(
            np.int64
        )
        packed_indices, counts = np.unique(
            np.concatenate(row_ids) << FEATURE_BITS | feature_ids, return_counts=True
        )
        rows = packed_indices >> FEATURE_BITS
        values = (1 + np.log(counts)) * np.sqrt(
            _TYPICAL_WORDS / (word_counts + _DAMPING_WORDS)
        )[rows]
        yield SparseRows(
            rows, packed_indices & ((1 << FEATURE_BITS) - 1), values, len(texts)
        )


def _extract_feature_lists(column: pa.Array) -> pa.Array:
    chunks = []
    for features in extract_text_features(column):
        fields = [features.columns.astype(np.int32), features.values.astype(np.float32)]
        offsets = np.searchsorted(features.rows, np.arange(features.height + 1)).astype(
            np.int32
        )
        chunks.append(
            pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(fields, ["feature", "value"])
            )
        )
    return pa.concat_arrays(chunks)
