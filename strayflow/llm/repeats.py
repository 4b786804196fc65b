"""Remove exact duplicate substrings from a corpus using suffix arrays (Lee et al., 2022).

A *window* is a substring of ``min_bytes`` bytes, and its *anchor* (minimizer) is the minimum hash of its shorter
substrings. Equal windows have equal anchors, so a window with a unique anchor cannot be a duplicate. Every other anchor
uses one of its locations as its *shard key* (the ``home`` column). Partitioning by that key puts all copies of a window
in one shard, so each shard's suffix array finds its duplicates independently. Consecutive windows with the same anchor
form a *segment*. Adjacent segments usually share a key and are merged into one *fragment*, so little text is sorted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strayflow.llm.external import SpillableStorage
from strayflow.llm.frames import (
    CheckpointStore,
    select_id_and_text,
    let,
    estimate_num_partitions,
    stored,
)
from strayflow.llm.induced_sorting import MAX_PREFIX, sort_suffixes
from strayflow.llm.texts import TextBuffer
from strayflow.llm.vectorized import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
)
from strayflow.operators.partitions import spread

_END, _SEPARATOR, _FIRST_BYTE = range(3)
_CHUNK_BYTES = 1 << 17
_MAX_SEGMENT_BYTES = 1 << 18


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings, which do not affect the result.

    A shard key with more than ``crowded_bytes`` of distinct fragments, such as a passage shared by a third of all
    documents, would skew one shard. Its fragments are repartitioned at a finer granularity.
    """

    anchor_bytes: int = 240
    shard_bytes: int = 4 << 20
    crowded_bytes: int = 2 << 20
    storage: SpillableStorage = SpillableStorage()


class _AnchorConfig(NamedTuple):
    """The anchor length and the size of the offset buckets that shard keys are derived from."""

    anchor_bytes: int
    place_bytes: int


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove all bytes covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    All copies are removed, including overlapping ones and those within one document. Matches never cross documents.
    Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal spans, as UTF-8 byte offsets ``start`` and ``end``) and
    ``kept`` (the remaining bytes; a span boundary may split a character). Null texts are treated as empty, and texts
    under ``min_bytes`` are unchanged. Rows sharing a ``doc_id`` must be identical and count as additional occurrences.
    """
    if not 0 < min_bytes <= MAX_PREFIX:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_PREFIX}")
    texts = select_id_and_text(docs).select(
        F.col("doc_id").alias("text_id"), F.col("text").cast("binary").alias("bytes")
    )
    # Coarse to fine: long fragments, then one key per anchor, then whole-window anchors, where no key can be skewed.
    anchor_bytes = min(sharding.anchor_bytes, min_bytes)
    anchor_configs = [
        _AnchorConfig(anchor_bytes, 1 << 16),
        _AnchorConfig(anchor_bytes, 1),
        _AnchorConfig(min_bytes, 128),
    ]
    with CheckpointStore(docs.sparkSession, "repeats") as checkpoints:
        repeated_spans = _find_repeated_spans(
            texts.withColumn("copies", F.lit(1).cast("long")),
            min_bytes,
            anchor_configs,
            sharding,
            checkpoints,
        )
        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
        merged_spans = let(
            sorted_spans,
            lambda spans: _merge_spans(
                spans, lambda left, right: right.start <= left.end
            ),
        )
        removed = stored(
            repeated_spans.groupBy("text_id").agg(merged_spans.alias("removed")),
            "removed",
        )
    joined = texts.join(removed.hint("shuffle_hash"), "text_id", "left")
    joined = joined.withColumn("removed", F.coalesce("removed", F.array()))
    return joined.select(
        F.col("text_id").alias("doc_id"),
        F.length("bytes").cast("long").alias("n_bytes"),
        "removed",
        let(
            F.col("bytes"), lambda content: _remove_spans(content, F.col("removed"))
        ).alias("kept"),
    )


def _find_repeated_spans(
    texts: DataFrame,
    min_bytes: int,
    anchor_configs: list[_AnchorConfig],
    sharding: ShardingConfig,
    checkpoints: CheckpointStore,
) -> DataFrame:
    """Return ``text_id``, ``start`` and ``end`` for each run of repeated windows. Each text counts ``copies`` times."""
    anchor_config, *finer_configs = anchor_configs
    occurrences = checkpoints.table(
        _find_candidate_segments(texts, min_bytes, anchor_config, checkpoints)
    )
    fragments = occurrences.groupBy("home", "bytes").agg(
        F.sum("copies").alias("copies")
    )
    fragments = checkpoints.table(fragments.withColumn("text_id", _digest("bytes")))

    key_sizes = fragments.groupBy("home").agg(F.sum(F.length("bytes")).alias("load"))
    skewed_keys = (
        checkpoints.table(key_sizes.filter(F.col("load") > sharding.crowded_bytes))
        if finer_configs
        else None
    )
    if skewed_keys is None or skewed_keys.isEmpty():
        spans = _find_repeats_in_shards(fragments, min_bytes, sharding)
    else:
        spans = _find_repeats_in_shards(
            fragments.join(skewed_keys, "home", "left_anti"), min_bytes, sharding
        )
        skewed_fragments = checkpoints.table(
            fragments.join(skewed_keys, "home", "left_semi").drop("home")
        )
        spans = spans.unionByName(
            _find_repeated_spans(
                skewed_fragments, min_bytes, finer_configs, sharding, checkpoints
            )
        )

    spans = checkpoints.table(spans).withColumnRenamed("text_id", "digest")
    occurrence_spans = occurrences.select("text_id", "offset", "digest").join(
        spans, "digest"
    )
    return occurrence_spans.select(
        "text_id",
        *((F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end")),
    )


def _digest(column_name: str) -> Column:
    return F.unhex(F.sha2(column_name, 224))


def _find_candidate_segments(
    texts: DataFrame,
    min_bytes: int,
    anchor_config: _AnchorConfig,
    checkpoints: CheckpointStore,
) -> DataFrame:
    """Merge segments with non-unique anchors into fragments, each with ``offset``, ``home``, ``bytes`` and ``digest``."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in TextBuffer.of(batch["bytes"]).chunks(_CHUNK_BYTES):
                text_idx, start, end, anchor, recurs = _segment_by_anchor(
                    chunk, min_bytes, anchor_config.anchor_bytes
                )
                source_rows = batch[rows].select(["text_id", "copies"]).take(text_idx)
                columns = [
                    *source_rows.columns,
                    start,
                    end,
                    anchor.view(np.int64),
                    recurs,
                ]
                yield pa.record_batch(
                    columns, ["text_id", "copies", "start", "end", "anchor", "recurs"]
                )

    id_type = texts.schema["text_id"].dataType.simpleString()
    schema = f"text_id {id_type}, copies long, start long, end long, anchor long, recurs boolean"
    segments = checkpoints.table(spread(texts).mapInArrow(segment_batches, schema))
    shard_key = F.min(
        F.xxhash64("text_id", F.floor(F.col("start") / anchor_config.place_bytes))
    ).alias("home")
    occurrence_count = F.sum(F.col("copies") + F.col("recurs").cast("int")).alias(
        "sightings"
    )
    shard_keys = checkpoints.table(
        segments.groupBy("anchor")
        .agg(shard_key, occurrence_count)
        .filter("sightings > 1")
        .drop("sightings")
    )

    def can_merge(left: Column, right: Column) -> Column:
        """Check whether two segments can merge. Periodic ones stay short: most are identical, so are sorted only twice."""
        adjacent = (left.home == right.home) & (left.end - right.start == min_bytes - 1)
        same_block = F.floor(left.start / _MAX_SEGMENT_BYTES) == F.floor(
            right.start / _MAX_SEGMENT_BYTES
        )
        return adjacent & same_block & ~left.recurs & ~right.recurs

    def extract_fragments(content: Column) -> Column:
        spans = _merge_spans(F.col("segments"), can_merge)
        return F.transform(
            spans,
            lambda span: span.withField(
                "bytes", _slice_content(content, span.start, span.end)
            ),
        )

    sorted_segments = F.sort_array(
        F.collect_set(F.struct("start", "end", "home", "recurs"))
    ).alias("segments")
    candidates = (
        segments.join(shard_keys, "anchor").groupBy("text_id").agg(sorted_segments)
    )
    fragments = texts.join(candidates.hint("shuffle_hash"), "text_id")
    fragments = fragments.select(
        "text_id", "copies", F.inline_outer(let(F.col("bytes"), extract_fragments))
    )
    offset = F.col("start").alias("offset")
    digest = _digest("bytes").alias("digest")
    return fragments.select("text_id", "copies", offset, "home", "bytes", digest)


def _segment_by_anchor(
    texts: TextBuffer, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's text index, start, end and anchor, and whether the anchor may recur within it."""
    width = 8 if anchor_bytes >= 8 else 1
    padded = np.concatenate([texts.data, np.zeros(min_bytes, np.uint8)])
    base_hashes = (
        np.ndarray(len(padded) - width + 1, f"<u{width}", padded, strides=(1,))
        * GOLDEN_RATIO_64
    )
    hashes = _widen_windows(base_hashes, width, anchor_bytes, _combine_hashes)
    anchors = _widen_windows(hashes, 1, min_bytes - anchor_bytes + 1, np.minimum)

    is_valid_start = np.ones(len(texts.data), bool)
    tail_lengths = np.minimum(np.diff(texts.bounds), min_bytes - 1)
    is_valid_start[ranges(texts.bounds[1:] - tail_lengths, tail_lengths)] = False
    runs = texts.runs(
        is_valid_start, cuts=np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    )
    # Periodic text has the same anchor throughout, so split long runs to limit the segment size.
    segment_counts = -(-runs.lengths // min_bytes)
    run_idx = lengths_to_segment_ids(segment_counts)
    offsets_in_run = ranges(0, segment_counts) * min_bytes
    starts = runs.starts[run_idx] + offsets_in_run
    window_counts = np.minimum(runs.lengths[run_idx] - offsets_in_run, min_bytes)
    text_idx = lengths_to_segment_ids(np.diff(runs.bounds))[run_idx]

    # Two windows of one segment can be equal only if the anchor recurs in the bytes that the segment spans.
    max_anchor_offset = min_bytes - anchor_bytes
    hash_windows = sliding_window_view(
        np.pad(hashes.astype(np.uint32), (0, min_bytes)), max_anchor_offset + min_bytes
    )
    occurrence_counts = np.count_nonzero(
        hash_windows[starts] == anchors[starts, None].astype(np.uint32), axis=1
    )
    offsets = starts - texts.bounds[text_idx]
    return (
        text_idx,
        offsets,
        offsets + window_counts + min_bytes - 1,
        anchors[starts],
        occurrence_counts > 1,
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left ^ left >> np.uint64(29)) + right) * GOLDEN_RATIO_64


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Widen sliding-window aggregates from ``width`` to ``target_width`` by combining pairs, which may overlap."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _find_repeats_in_shards(
    fragments: DataFrame, min_bytes: int, sharding: ShardingConfig
) -> DataFrame:
    """Find repeated windows per shard: those that share a prefix of ``min_bytes`` with a suffix array neighbour.

    A fragment that occurs more than once is added to its shard twice, which is enough to mark it as a duplicate.
    """
    storage = sharding.storage
    capped_copies = F.least("copies", F.lit(2))

    def scan_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_metadata = []

        def iter_symbols() -> Iterator[np.ndarray]:
            for batch in batches:
                for rows, _ in TextBuffer.of(batch["bytes"]).chunks():
                    replicated = batch[rows].take(
                        lengths_to_segment_ids(batch["times"][rows].to_numpy())
                    )
                    texts = TextBuffer.of(replicated["bytes"])
                    chunk_metadata.append(
                        (replicated["text_id"], np.diff(texts.bounds) + 1)
                    )
                    yield np.insert(
                        texts.data + np.uint16(_FIRST_BYTE),
                        texts.bounds[1:],
                        _SEPARATOR,
                    )
            yield np.array([_END])

        text = storage.concatenate(iter_symbols(), np.uint16)
        suffix_array, lcp = sort_suffixes(text, _FIRST_BYTE + 256, min_bytes, storage)
        is_repeated = storage.zeros(len(text), bool)
        for block in storage.blocks(len(text)):
            ranks = np.flatnonzero(lcp[block] >= min_bytes) + block.start
            is_repeated[suffix_array[ranks]] = is_repeated[suffix_array[ranks - 1]] = (
                True
            )

        for ids, sizes in chunk_metadata:
            mask = TextBuffer(is_repeated[: sizes.sum()], lengths_to_offsets(sizes))
            is_repeated = is_repeated[sizes.sum() :]
            # A suffix that starts this close to the end of its fragment can match only across the separator.
            mask.data[
                ranges(mask.bounds[1:] - min_bytes, np.full(len(sizes), min_bytes))
            ] = False
            runs = mask.runs(mask.data)
            text_idx = lengths_to_segment_ids(np.diff(runs.bounds))
            start = runs.starts - mask.bounds[text_idx]
            end = start + runs.lengths + min_bytes - 1
            yield pa.record_batch(
                {"text_id": ids.take(text_idx), "start": start, "end": end}
            )

    shards = fragments.repartition(
        estimate_num_partitions(
            fragments, F.length("bytes") * capped_copies, sharding.shard_bytes
        ),
        "home",
    )
    return (
        shards.withColumn("times", capped_copies)
        .mapInArrow(scan_shard, "text_id binary, start long, end long")
        .distinct()
    )


def _merge_spans(
    spans: Column, can_merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge consecutive spans that satisfy ``can_merge``. Both starts and ends must be in ascending order."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | ~can_merge(F.get(spans, i - 1), span)
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | ~can_merge(span, F.get(spans, i + 1)),
    )
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last.end)
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length(content).cast("long"))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: _slice_content(content, start, end).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")


def _slice_content(content: Column, start: Column, end: Column) -> Column:
    return F.substring(content, (start + 1).cast("int"), (end - start).cast("int"))
