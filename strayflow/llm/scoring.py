"""Score documents with language models trained on the whole corpus, with no limit on model size.

No model is broadcast. Documents are hash-partitioned into multi-megabyte blocks. The distinct words and byte n-grams
of each block are joined with the models, and the block is scored against the resulting model subset.
A word that occurs in every document therefore costs only one row per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strayflow.llm.context_trees import MAX_DEPTH, compute_code_lengths
from strayflow.llm.frames import (
    CheckpointStore,
    drop_null_ids,
    estimate_num_partitions,
    stored,
)
from strayflow.llm.texts import TextBuffer, find_indices
from strayflow.llm.vectorized import (
    PerfectHashMap,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_starts,
)

BLOCK_BYTES = 48 << 20
_CHUNK_BYTES = 1 << 20
_ROW_BYTES = 32
_CHUNKS_PER_MERGE = 4
# UTF-8 never uses this byte, so it serves as both start-of-text padding and the end-of-text marker.
_BOUNDARY = 0xFF
_END_WORD = b""
_USAGE_SCHEMA = "block int, word binary, gram long, count int"
_SCORE_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double, bits_per_byte double
"""


def score_documents(
    docs: DataFrame, held_out: Column | None = None, depth: int = 5
) -> DataFrame:
    """Train on the documents that are not ``held_out`` and score every full text, with ASCII letters lowercased.

    ``score`` is the text's log10 probability under context-tree weighting over ``depth`` bytes, and ``bits_per_byte``
    is the equivalent code length, counting the end marker as a byte. ``base_score`` is the log10 probability under a
    baseline unigram model with add-one smoothing. ``n_tokens`` counts the words separated by ASCII whitespace plus one
    end token; ``n_known`` of them occur in the training data, which has ``train_tokens`` tokens.

    A null text is treated as empty, so only its end marker is scored. With no training data, each byte costs eight
    bits. Duplicate rows are trained on and scored once per occurrence. A null ``held_out`` is treated as false.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must lie between 0 and {MAX_DEPTH}")
    texts = drop_null_ids(docs).select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.coalesce(F.lit(held_out), F.lit(False)).alias("held_out"),
    )
    n_blocks = estimate_num_partitions(
        texts, F.length("text") + _ROW_BYTES, BLOCK_BYTES
    )
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int")
    )

    with CheckpointStore(docs.sparkSession, "scoring") as checkpoints:
        usage = checkpoints.table(
            blocks.repartitionById(n_blocks, "block").mapInArrow(
                partial(_count_block_usage, depth), _USAGE_SCHEMA
            )
        )
        word_usage, ngram_usage = (
            usage.select("block", key_col, "count").dropna()
            for key_col in ("word", "gram")
        )
        words = checkpoints.table(
            word_usage.groupBy("word")
            .agg(F.sum("count").alias("count"))
            .filter(F.col("count") > 0)
        )
        train_tokens, vocab_size = words.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        with CheckpointStore(docs.sparkSession, "context-trees") as tree_checkpoints:
            ngrams = tree_checkpoints.table(
                ngram_usage.groupBy("gram").agg(F.sum("count").alias("count"))
            )
            ngrams = checkpoints.table(
                compute_code_lengths(ngrams, depth, tree_checkpoints)
            )

        for model_usage, model, key_col in (
            (word_usage, words, "word"),
            (ngram_usage, ngrams, "gram"),
        ):
            model_subsets = checkpoints.table(
                model_usage.drop("count").join(model, key_col)
            )
            blocks = blocks.unionByName(model_subsets, allowMissingColumns=True)
        model_rows_first = blocks.repartitionById(
            n_blocks, "block"
        ).sortWithinPartitions(F.isnotnull("doc_id"))
        return stored(
            model_rows_first.mapInArrow(
                partial(_score_batches, depth, train_tokens, vocab_size), _SCORE_SCHEMA
            ),
            "scores",
        )


def _words(texts: TextBuffer) -> tuple[pa.Array, np.ndarray]:
    """Return all words, with ``_END_WORD`` appended after each text, and the token count per text."""
    spans = texts.words()
    lengths = np.insert(spans.lengths, spans.bounds[1:], len(_END_WORD))
    return (
        TextBuffer(texts.data[texts.visible()], lengths_to_offsets(lengths)).to_arrow(),
        np.diff(spans.bounds) + 1,
    )


def _extract_ngrams(texts: TextBuffer, depth: int) -> np.ndarray:
    """Return the n-gram ending at each byte of each text, followed by the one for that text's end marker."""
    ngram_size = depth + 1
    padded = np.insert(
        texts.data,
        np.concatenate([np.zeros(7, int), np.repeat(texts.bounds[1:], ngram_size)]),
        _BOUNDARY,
    )
    ngrams = (
        np.ndarray(len(padded) - 7, ">i8", padded, strides=(1,))
        & (1 << 8 * ngram_size) - 1
    )
    keep_skip_lengths = np.column_stack(
        [np.diff(texts.bounds) + 1, np.full(len(texts), depth)]
    ).ravel()
    return ngrams[np.repeat(np.tile([True, False], len(texts)), keep_skip_lengths)]


def _count_block_usage(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per distinct word and n-gram in a block, with its count in the training documents."""
    words, ngrams = [], []
    for batch in batches:
        block = batch["block"][0]
        for weight, row_mask in (
            (1, pc.invert(batch["held_out"])),
            (0, batch["held_out"]),
        ):
            for _, texts in TextBuffer.of(batch["text"].filter(row_mask)).chunks(
                _CHUNK_BYTES
            ):
                if len(words) > _CHUNKS_PER_MERGE:
                    words = [_merge_word_counts(words)]
                    ngrams = [_merge_ngram_counts(ngrams)]
                texts = texts.lowered()
                distinct, counts = pc.value_counts(_words(texts)[0]).flatten()
                words.append((distinct, counts.to_numpy().astype(np.int32) * weight))
                distinct, counts = np.unique(
                    _extract_ngrams(texts, depth), return_counts=True
                )
                ngrams.append((distinct, counts.astype(np.int32) * weight))
    if not words:
        return
    for key_col, (distinct, counts) in (
        ("word", _merge_word_counts(words)),
        ("gram", _merge_ngram_counts(ngrams)),
    ):
        key_arrays = {
            "word": pa.nulls(len(counts), pa.binary()),
            "gram": pa.nulls(len(counts), pa.int64()),
            key_col: distinct,
        }
        usage = pa.table(
            {"block": pa.repeat(block, len(counts)), **key_arrays, "count": counts}
        )
        yield from usage.to_batches(max_chunksize=1 << 16)


def _merge_word_counts(
    partial_counts: list[tuple[pa.Array, np.ndarray]],
) -> tuple[pa.Array, np.ndarray]:
    words, counts = zip(*partial_counts)
    encoded = pa.concat_arrays(words).dictionary_encode()
    return encoded.dictionary, np.bincount(
        encoded.indices.to_numpy(), np.concatenate(counts)
    ).astype(np.int32)


def _merge_ngram_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum partial counts by n-gram. Each input is already sorted, so the stable sort only has to merge them."""
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams.take(order)
    counts = counts.take(order)
    group_starts = run_starts(ngrams)
    return ngrams.take(group_starts), np.add.reduceat(
        counts, group_starts, dtype=np.int32
    )


def _score_batches(
    depth: int, tokens: int, vocabulary: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load a block's model subset from its leading rows, then score its documents batch by batch."""
    word_rows, ngram_rows, model = [], [], None
    for batch in batches:
        if model is None:
            word_rows.append(
                batch.select(["word", "count"]).filter(batch["word"].is_valid())
            )
            ngram_rows.append(
                batch.select(["gram", "bits"]).filter(batch["gram"].is_valid())
            )
        docs = batch[batch["doc_id"].null_count :]
        for rows, texts in TextBuffer.of(docs["text"]).chunks(_CHUNK_BYTES):
            if model is None:
                model = _ModelSubset(
                    pa.concat_batches(word_rows),
                    pa.concat_batches(ngram_rows),
                    tokens,
                    vocabulary,
                )
                del word_rows, ngram_rows
            metrics = model.score(texts.lowered(), depth)
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"][rows],
                    "held_out": docs["held_out"][rows],
                    **metrics,
                }
            )


class _ModelSubset:
    """The training counts of a block's in-vocabulary words and the code lengths of all its n-grams."""

    def __init__(
        self,
        words: pa.RecordBatch,
        ngrams: pa.RecordBatch,
        tokens: int,
        vocabulary: int,
    ) -> None:
        self._tokens, self._words = tokens, words["word"]
        self._word_scores = np.log10(
            (np.append(words["count"].to_numpy(), 0) + 1) / (tokens + vocabulary + 1)
        )
        self._bits = PerfectHashMap(
            ngrams["gram"].to_numpy(), ngrams["bits"].to_numpy()
        )

    def score(self, texts: TextBuffer, depth: int) -> dict[str, np.ndarray]:
        words, n_tokens = _words(texts)
        unknown_idx = len(self._words)
        text_idx = lengths_to_segment_ids(n_tokens)
        words = words.dictionary_encode()
        word_idx = find_indices(words.dictionary, self._words, unknown_idx)[
            words.indices.to_numpy()
        ]
        n_symbols = np.diff(texts.bounds) + 1
        bits = np.add.reduceat(
            self._bits[_extract_ngrams(texts, depth)],
            lengths_to_offsets(n_symbols)[:-1],
        )
        return {
            "n_tokens": n_tokens,
            "n_known": np.bincount(
                text_idx[word_idx != unknown_idx], minlength=len(texts)
            ),
            "train_tokens": np.full(len(texts), self._tokens),
            "base_score": np.bincount(text_idx, self._word_scores[word_idx]),
            "score": -bits * math.log10(2),
            "bits_per_byte": bits / n_symbols,
        }
