"""Pack token pieces into fixed-size sequences by shortest-pack-first histogram packing (Krell et al., 2021).

The packing is planned on the histogram of piece lengths, which has at most ``capacity`` rows regardless of corpus
size. Each piece is then assigned a position based on its rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strayflow.llm.frames import stored
from strayflow.llm.tokenizing import ID_TYPE, token_pieces
from strayflow.operators.bounded import collect_bounded, create_local_df

_RANK_SHARDS = 1 << 16
_MIN_SHARD_ROWS = 64
MAX_BROADCAST_PLACEMENTS = 500_000


class Placement(NamedTuple):
    """Assignment of ``count`` equal-length pieces to consecutive sequences, ``repeat`` in each, at the same offset."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    first_offset: int
    repeat: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> Iterator[Placement]:
    """Assign pieces, longest first, to the shortest packs with enough remaining capacity.

    Consecutive sequences with the same piece lengths form a pattern, stored as ``(filled, first sequence, count)``.
    Each length splits at most one pattern and creates at most two, so there are at most ``3 * capacity`` patterns.
    """
    patterns: list[tuple[int, int, int]] = []
    num_sequences = 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            if patterns and patterns[0][0] + length <= capacity:
                filled, first_sequence, available = heapq.heappop(patterns)
                used, repeat = min(available, remaining), 1
                if used < available:
                    heapq.heappush(
                        patterns, (filled, first_sequence + used, available - used)
                    )
            else:
                repeat = min(capacity // length, remaining)
                filled = 0
                first_sequence = num_sequences
                used = remaining // repeat
                num_sequences += used
            yield Placement(length, rank, used * repeat, first_sequence, filled, repeat)
            heapq.heappush(patterns, (filled + length * repeat, first_sequence, used))
            rank += used * repeat


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, replacing any columns with those names.

    ``pieces`` needs ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``; other columns are passed through.
    Sequences are numbered from 0 and filled without gaps. The result does not depend on input partitioning.
    Duplicate rows are each placed separately, and an empty input produces an empty result.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    length_counts = collect_bounded(
        pieces.groupBy("length").agg(F.count("*").alias("pieces")),
        capacity,
        "piece lengths",
    )
    histogram = dict(
        zip(length_counts["length"].to_pylist(), length_counts["pieces"].to_pylist())
    )
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")

    plan = list(plan_packing(histogram, capacity))
    schema = ", ".join(f"{name} long" for name in Placement._fields)
    placements = create_local_df(
        spark, schema, list(zip(*plan)) or [[]] * len(Placement._fields)
    )
    placements = placements.withColumnRenamed("length", "placed_length")
    placements = (
        F.broadcast(placements)
        if len(plan) <= MAX_BROADCAST_PLACEMENTS
        else placements.hint("merge")
    )

    relative_rank = F.col("rank") - F.col("first_rank")
    join_condition = (
        (F.col("length") == F.col("placed_length"))
        & (relative_rank >= 0)
        & (relative_rank < F.col("count"))
    )
    return (
        _rank_within_length(pieces, histogram)
        .join(placements, join_condition)
        .select(
            "piece.*",
            (
                F.col("first_sequence")
                + F.call_function("div", relative_rank, F.col("repeat"))
            ).alias("sequence_id"),
            (
                F.col("first_offset")
                + relative_rank % F.col("repeat") * F.col("length")
            ).alias("offset"),
        )
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0. Frequent lengths are sharded across tasks to avoid skew.

    There are at most ``_RANK_SHARDS`` shards plus one per length, which bounds the size of both broadcasts.
    """
    rows_per_shard = max(_MIN_SHARD_ROWS, -(-sum(histogram.values()) // _RANK_SHARDS))
    shard_counts = [-(-count // rows_per_shard) for count in histogram.values()]
    shards = create_local_df(
        pieces.sparkSession, "length long, shards long", [histogram, shard_counts]
    )
    sharded = (
        pieces.select("length", "doc_id", "start", F.struct("*").alias("piece"))
        .join(F.broadcast(shards), "length")
        .withColumn("shard", F.pmod(F.xxhash64("doc_id", "start"), "shards"))
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shard_offsets = sharded.groupBy("length", "shard").count()
    shard_offsets = shard_offsets.select(
        "length", "shard", (running_total - F.col("count")).alias("earlier")
    )
    rank_in_shard = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("doc_id", "start")
    )
    ranked = sharded.join(F.broadcast(shard_offsets), ["length", "shard"])
    return ranked.select(
        "piece", "length", (F.col("earlier") + rank_in_shard - 1).alias("rank")
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2
) -> DataFrame:
    """Tokenize and pack whole documents. Returns the rows of ``token_pieces`` with ``sequence_id`` and ``offset``."""
    return pack_pieces(token_pieces(docs, tokenizer_file, capacity, end_id), capacity)


def assemble_sequences(
    packed: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its token ``ids``, unpadded length ``n_tokens`` and ``pieces``.

    A sequence is padded to ``capacity`` unless its length is a power of two, which is already a valid batch shape.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    num_tokens = F.col("n_tokens")
    padded_bytes = (
        F.when(F.bit_count(num_tokens) == 1, num_tokens).otherwise(capacity)
        * ID_TYPE.itemsize
    )
    ids = F.aggregate("parts", F.lit(b""), lambda acc, part: F.concat(acc, part["ids"]))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            ids,
            padded_bytes.cast("int"),
            F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little")),
        ).alias("ids"),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )
