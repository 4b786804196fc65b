"""Cluster documents by the Jaccard similarity of their word shingles, using a pigeonhole join on parity sketches.

No step produces false negatives:

1. Count the sketch blocks that each document shares with any other. Most share too few to be candidates.
2. Deduplicate candidates with identical shingle sets, keeping one representative.
3. Join each candidate on only its rarest ``budget + 1`` blocks, so that boilerplate does not create hot keys.
   Candidates that match on a block are assigned to the *cell* of the most typical one among them, the *hub*.
4. Verify each candidate against its best hub. This resolves even a huge cluster with one comparison per member.
5. Compare members that are not yet connected to a cell's hub with the whole cell, in tiles of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strayflow.llm.components import connected_components
from strayflow.llm.frames import (
    CheckpointStore,
    select_id_and_text,
    drop_null_ids,
    estimate_num_partitions,
    stored,
)
from strayflow.llm.parity import BlockKeys, ShingleSets, find_spanning_links
from strayflow.llm.texts import TextBuffer
from strayflow.llm.vectorized import mix64, run_starts
from strayflow.llm.workers import releasing_memory
from strayflow.operators.partitions import spread

BUCKET_TEXT_BYTES = 8 << 20
TILE_SHINGLES = 250_000
_BATCH_BYTES = 12 << 20
_MIN_TILE_WEIGHT = 500
_PACKED_SCHEMA = "bucket long, keys binary, owners binary"


def similarity_classes(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the connected component.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.
    Words are split on ASCII whitespace, with A-Z lowercased; shingles are compared by 64-bit hash. A text with fewer
    than ``width`` words is a single shingle. A null or blank text has no shingles and is never linked. Rows that share
    a ``doc_id`` must be exact duplicates, and each produces an output row. The result is exact for any ``percent``,
    but below about 70 the block keys are no longer selective and the cost approaches an all-pairs comparison.
    """
    if not 0 < percent <= 100 or width < 1:
        raise ValueError(
            "percent must lie between 1 and 100, and width must be positive"
        )
    texts = select_id_and_text(docs)
    with CheckpointStore(docs.sparkSession, "near-duplicates") as checkpoints:
        shared_counts = checkpoints.table(_count_shared_blocks(texts, width, percent))
        # The counts grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
        screened = checkpoints.table(
            _screen_candidates(
                texts.join(shared_counts.hint("shuffle_hash"), "doc_id", "left"),
                width,
                percent,
            )
        )
        candidates = screened.filter(F.col("digest").isNotNull())
        representatives = checkpoints.table(
            candidates.groupBy("digest").agg(F.min("doc_id").alias("node"))
        )
        shingle_sets = candidates.select("doc_id", "n_shingles", "shingles")
        shingle_sets = checkpoints.table(
            shingle_sets.join(
                representatives, F.col("doc_id") == F.col("node"), "left_semi"
            )
        )

        cells = _cells(shingle_sets, percent, checkpoints)
        hub_links = checkpoints.table(_find_hub_links(cells, shingle_sets, percent))
        roots = connected_components(
            hub_links.union(
                _find_cell_links(cells, hub_links, shingle_sets, percent, checkpoints)
            ),
            checkpoints,
        )

        components = representatives.join(roots, "node", "left").select(
            "digest", F.coalesce("root", "node").alias("component_id")
        )
        clustered = candidates.join(checkpoints.table(components), "digest").select(
            "doc_id", "n_shingles", "component_id"
        )
        singletons = screened.filter(F.col("digest").isNull()).select(
            "doc_id", "n_shingles", "doc_id"
        )
        return stored(clustered.union(singletons), "classes")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the rows with the minimum ``doc_id`` in each near-duplicate cluster. Null and blank texts are all kept."""
    duplicates = similarity_classes(docs, width, percent).filter(
        F.col("doc_id") != F.col("component_id")
    )
    duplicates = duplicates.select("doc_id").hint("shuffle_hash")
    return drop_null_ids(docs).join(duplicates, "doc_id", "left_anti").select(docs["*"])


def _count_shared_blocks(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Count each document's shared blocks in its ``even`` and ``odd`` size bands, omitting documents with none.

    There is about one key per two words, so keys are shuffled as packed arrays, one row per bucket instead of per key.
    """
    num_key_buckets = estimate_num_partitions(
        texts, F.octet_length("text"), BUCKET_TEXT_BYTES
    )
    num_doc_buckets = -(-num_key_buckets // 2)

    @releasing_memory
    def partition_block_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text_batch in TextBuffer.of(batch["text"]).chunks(_BATCH_BYTES):
                keys = []
                owners = []
                doc_ids = batch["doc_id"].to_numpy()[rows]
                for chunk_rows, chunk in text_batch.chunks():
                    blocks = BlockKeys.of(ShingleSets.of_texts(chunk, width), percent)
                    keys.append(blocks.keys)
                    owners.append(
                        np.repeat(doc_ids[chunk_rows][blocks.owners], blocks.counts)
                    )
                yield _partition_by_key(
                    np.concatenate(keys), np.concatenate(owners), num_key_buckets
                )

    def find_shared_keys(bucket: pa.Table) -> pa.Table:
        keys, owners = _unpack_bucket(bucket)
        is_shared = _is_duplicated(keys) | (keys >> 1 == 0)
        return pa.table(
            _pack_buckets(
                keys[is_shared] & 1,
                owners[is_shared],
                mix64(owners[is_shared].view(np.uint64)),
                num_doc_buckets,
            )
        )

    def count_by_document(bucket: pa.Table) -> pa.Table:
        band_parity, owners = _unpack_bucket(bucket)
        encoded = pc.dictionary_encode(owners)
        counts = np.bincount(
            2 * encoded.indices.to_numpy() + band_parity,
            minlength=2 * len(encoded.dictionary),
        )
        return pa.table(
            {"doc_id": encoded.dictionary, "even": counts[::2], "odd": counts[1::2]}
        )

    shared_keys = (
        spread(texts)
        .mapInArrow(partition_block_keys, _PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(find_shared_keys, _PACKED_SCHEMA)
    )
    return shared_keys.groupBy("bucket").applyInArrow(
        count_by_document, "doc_id long, even long, odd long"
    )


def _partition_by_key(
    keys: np.ndarray, owners: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Hash-partition block keys into packed buckets.

    Two occurrences prove that a key is shared. To avoid skew, further occurrences are reduced to count markers
    (key 0 or 1) and partitioned by document instead.
    """
    duplicate_indices = np.flatnonzero(_is_duplicated(keys))
    duplicate_indices = duplicate_indices[np.argsort(keys[duplicate_indices])]
    excess_indices = duplicate_indices[2:][
        keys[duplicate_indices[2:]] == keys[duplicate_indices[:-2]]
    ]
    partition_hashes = keys.view(np.uint64) >> np.uint64(32)
    partition_hashes[excess_indices] = mix64(owners[excess_indices].view(np.uint64))
    keys[excess_indices] &= 1
    return _pack_buckets(keys, owners, partition_hashes, num_buckets)


def _pack_buckets(
    keys: np.ndarray, owners: np.ndarray, partition_hashes: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack keys and their owners into one row per bucket.

    Buckets are small, so the low 32 bits of a key are enough: a collision can only inflate a count.
    """
    bucket_ids = (partition_hashes % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_starts = run_starts(bucket_ids[order])
    bounds = np.append(bucket_starts, len(order))
    packed = [
        TextBuffer(values[order].view(np.uint8), values.itemsize * bounds)
        for values in (keys.astype(np.uint32), owners)
    ]
    columns = [
        bucket_ids[order[bucket_starts]].astype(np.int64),
        *(buffer.to_arrow() for buffer in packed),
    ]
    return pa.record_batch(columns, ["bucket", "keys", "owners"])


def _unpack_bucket(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return TextBuffer.of(bucket["keys"]).data.view(np.uint32), TextBuffer.of(
        bucket["owners"]
    ).data.view(np.int64)


def _is_duplicated(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    return pc.is_in(
        keys, pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    ).to_numpy(zero_copy_only=False)


def _screen_candidates(
    texts_with_counts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return each document's ``n_shingles``, plus ``shingles`` and ``digest`` if it shares enough blocks to match."""

    @releasing_memory
    def screen_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared_counts = np.column_stack(
                [batch[band].fill_null(0).to_numpy() for band in ("even", "odd")]
            )
            for rows, chunk in TextBuffer.of(batch["text"]).chunks():
                shingle_sets = ShingleSets.of_texts(chunk, width)
                blocks = BlockKeys.of(shingle_sets, percent)
                is_candidate = np.zeros(len(chunk), bool)
                is_candidate[
                    blocks.owners[
                        shared_counts[rows][blocks.owners, blocks.bands & 1]
                        >= blocks.needed
                    ]
                ] = True
                shingles = pc.if_else(is_candidate, shingle_sets.to_column(), None)
                digests = [
                    content and hashlib.sha224(content).digest()
                    for content in shingles.to_pylist()
                ]
                columns = [
                    batch["doc_id"][rows],
                    shingle_sets.sizes,
                    pa.array(digests, pa.binary()),
                    shingles,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "n_shingles", "digest", "shingles"]
                )

    return texts_with_counts.mapInArrow(
        screen_batches, "doc_id long, n_shingles long, digest binary, shingles binary"
    )


def _cells(
    shingle_sets: DataFrame, percent: int, checkpoints: CheckpointStore
) -> DataFrame:
    """Assign shingle sets to cells so that any two similar sets share a hub.

    Returns rows of ``hub``, the hub's ``typicality``, ``doc_id`` and ``n_shingles``.
    """

    @releasing_memory
    def compute_block_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _ in TextBuffer.of(batch["shingles"]).chunks():
                blocks = BlockKeys.of(
                    ShingleSets.of_column(batch["shingles"][rows]), percent
                )
                sketches = (
                    batch[rows].select(["doc_id", "n_shingles"]).take(blocks.owners)
                )
                keys = pa.ListArray.from_arrays(
                    np.append(0, blocks.counts.cumsum()).astype(np.int32), blocks.keys
                )
                columns = [*sketches.columns, blocks.bands, blocks.needed, keys]
                yield pa.record_batch(
                    columns, ["doc_id", "n_shingles", "band", "needed", "keys"]
                )

    schema = "doc_id long, n_shingles long, band long, needed long, keys array<long>"
    sketches = checkpoints.table(
        spread(shingle_sets).mapInArrow(compute_block_keys, schema)
    )
    postings = sketches.withColumn("key", F.explode("keys")).drop("keys")
    key_counts = (
        postings.groupBy("key")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )

    # Prefix filter: a similar set shares `needed` keys, so one remains after dropping the `needed - 1` most frequent.
    ranked_keys = F.sort_array(F.collect_set(F.struct("holders", "key")))
    shared_keys = postings.join(checkpoints.table(key_counts), "key").groupBy(
        "doc_id", "n_shingles", "band", "needed"
    )
    shared_keys = shared_keys.agg(
        ranked_keys.alias("ranked"),
        (F.sum("holders") / F.col("needed")).alias("typicality"),
    )
    rarest_keys = F.slice(
        F.col("ranked.key"),
        1,
        F.greatest(F.size("ranked") - F.col("needed") + 1, F.lit(0)).cast("int"),
    )
    probes = checkpoints.table(
        shared_keys.select(
            "doc_id", "n_shingles", "typicality", F.explode(rarest_keys).alias("key")
        )
    )

    best_hub = F.max(F.struct("typicality", F.col("doc_id").alias("hub")))
    hubs = (
        probes.groupBy("key")
        .agg(best_hub.alias("best"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    matches = probes.drop("typicality").join(
        checkpoints.table(hubs.select("key", "best.*")), "key"
    )
    return checkpoints.table(
        matches.groupBy("hub", "doc_id", "n_shingles").agg(
            F.max("typicality").alias("typicality")
        )
    )


def _find_hub_links(
    cells: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Link each set (``left``) to its most typical hub (``right``) if the pair meets the similarity threshold."""

    def is_similar(doc_sets: pa.Array, hub_sets: pa.Array) -> pa.Array:
        doc_sets, hub_sets = ShingleSets.of_column(doc_sets), ShingleSets.of_column(
            hub_sets
        )
        pairs = (
            (doc_sets.members(row), hub_sets.members(row))
            for row in range(len(doc_sets.sizes))
        )
        intersection_sizes = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )
        return pa.array(
            100 * intersection_sizes
            >= percent * (doc_sets.sizes + hub_sets.sizes - intersection_sizes)
        )

    best_hubs = cells.groupBy(F.col("doc_id").alias("left")).agg(
        F.max(F.struct("typicality", "hub"))["hub"].alias("right")
    )
    pairs = best_hubs.filter(F.col("left") != F.col("right"))
    for side in ("left", "right"):
        pairs = pairs.join(
            shingle_sets.select(
                F.col("doc_id").alias(side), F.col("shingles").alias(f"{side}_set")
            ),
            side,
        )
    return pairs.filter(
        F.arrow_udf(is_similar, "boolean")("left_set", "right_set")
    ).select("left", "right")


def _find_cell_links(
    cells: DataFrame,
    hub_links: DataFrame,
    shingle_sets: DataFrame,
    percent: int,
    checkpoints: CheckpointStore,
) -> DataFrame:
    """Compare the members of each cell to find links that ``hub_links`` does not cover."""

    def with_class(df: DataFrame, id_col: str, class_col: str) -> DataFrame:
        class_lookup = hub_links.select(
            F.col("left").alias(id_col), F.col("right").alias(class_col)
        )
        return df.join(class_lookup, id_col, "left").withColumn(
            class_col, F.coalesce(class_col, id_col)
        )

    def count_groups(condition: Column) -> Column:
        weight = F.when(
            condition, F.greatest("n_shingles", F.lit(_MIN_TILE_WEIGHT))
        ).otherwise(0)
        return F.ceil(F.sum(weight) / TILE_SHINGLES)

    members = with_class(with_class(cells, "doc_id", "class"), "hub", "hub_class")
    is_unlinked = ~F.col("class").isin(F.col("hub"), F.col("hub_class"))
    label = F.when(is_unlinked, F.col("class")).otherwise(F.col("hub")).alias("class")
    members = checkpoints.table(
        members.select("hub", "doc_id", "n_shingles", is_unlinked.alias("loose"), label)
    )
    group_counts = count_groups(F.col("loose")).alias("open"), count_groups(
        ~F.col("loose")
    ).alias("closed")
    cell_sizes = members.groupBy("hub").agg(*group_counts)
    members = members.join(
        checkpoints.table(cell_sizes.filter(F.col("open") > 0)), "hub"
    )

    # Members not linked to the hub (`loose`) are hashed into the cell's first `open` groups.
    # A tile is a pair of groups that includes at least one of those.
    doc_hash = F.xxhash64("doc_id")
    group = F.when(F.col("loose"), F.pmod(doc_hash, "open")).otherwise(
        F.col("open") + F.pmod(doc_hash, "closed")
    )
    last_group = (
        F.col("open") - 1 + F.when(F.col("loose"), F.col("closed")).otherwise(0)
    )
    assigned = members.select(
        "hub", "doc_id", "class", group.alias("group"), last_group.alias("last")
    )
    assigned = assigned.join(shingle_sets.drop("n_shingles"), "doc_id").withColumn(
        "other", F.explode(F.sequence(F.lit(0), "last"))
    )
    tiles = assigned.withColumns(
        {"low": F.least("group", "other"), "high": F.greatest("group", "other")}
    )

    def find_tile_links(tile: pa.Table) -> pa.Table:
        doc_ids, classes, groups = (
            tile[name].to_numpy() for name in ("doc_id", "class", "group")
        )
        left, right = (
            np.flatnonzero(groups == tile[side][0].as_py()) for side in ("low", "high")
        )
        links = find_spanning_links(
            ShingleSets.of_column(tile["shingles"]), classes, left, right, percent
        )
        return pa.table(
            list(doc_ids[np.array(links, np.int64).reshape(-1, 2).T]), ["left", "right"]
        )

    return tiles.groupBy("hub", "low", "high").applyInArrow(
        find_tile_links, "left long, right long"
    )
