"""Shingle sets and their parity sketches.

In a parity sketch each shingle flips one bit. Shingles that two sets share cancel out, so the Hamming distance between
their sketches is at most the size of their symmetric difference. The similarity threshold bounds that difference by a
``budget``. If sketches are split into blocks, at most ``budget`` blocks differ, so any ``budget + 1`` include a match.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from strayflow.llm.texts import TextBuffer
from strayflow.llm.vectorized import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    lengths_to_segment_ids,
    ranges,
    run_starts,
)

_MIN_BLOCKS = 64
_BLOCKS_PER_DIFFERENCE = 2
_FOLDED_BITS_PER_SHINGLE = 4
_HALF_HASH_BITS = np.uint64(32)


@dataclass(frozen=True)
class ShingleSets:
    """A batch of shingle sets. Set ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``: sorted, distinct 64-bit hashes."""

    hashes: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of_texts(texts: TextBuffer, width: int) -> ShingleSets:
        """Hash ``width``-word shingles with A-Z lowercased. Shorter texts yield one shingle, and blank texts none."""
        texts = texts.lowered()
        words = texts.words()
        counts = np.diff(words.bounds)
        starts = words.bounds[:-1] + width * np.arange(len(texts))
        padded_hashes = np.zeros(
            len(words.starts) + width * (len(texts) + 1), np.uint64
        )
        padded_hashes[ranges(starts, counts)] = texts.hashes(
            words.starts, words.lengths
        )
        rolling_hashes = np.zeros(len(padded_hashes) - width, np.uint64)
        for offset in range(width):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += padded_hashes[offset : offset + len(rolling_hashes)]
        counts = np.maximum(counts - width + 1, counts > 0)
        hashes = mix64(rolling_hashes[ranges(starts, counts)])
        bounds = lengths_to_offsets(counts)
        for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            hashes[start:stop].sort()
        distinct_indices = run_starts(hashes, lengths_to_segment_ids(counts))
        return ShingleSets(
            hashes[distinct_indices], np.searchsorted(distinct_indices, bounds)
        )

    @staticmethod
    def of_column(column: pa.Array | pa.ChunkedArray) -> ShingleSets:
        packed = TextBuffer.of(column)
        return ShingleSets(packed.data.view("<u8"), packed.bounds // 8)

    def to_column(self) -> pa.Array:
        return TextBuffer(self.hashes.view(np.uint8), self.bounds * 8).to_arrow()

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def members(self, index: int) -> np.ndarray:
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]

    def folded_sketches(self) -> np.ndarray:
        """Build compact parity sketches with a few bits per shingle, as one row of 64-bit words per set."""
        num_words = -(-_FOLDED_BITS_PER_SHINGLE * int(self.sizes.max(initial=1)) // 64)
        sketches = np.zeros(len(self.sizes) * num_words, np.uint64)
        word_indices = (
            (self.hashes >> _HALF_HASH_BITS) * np.uint64(num_words) >> _HALF_HASH_BITS
        ).view(np.int64) + lengths_to_segment_ids(self.sizes) * num_words
        word_starts = run_starts(word_indices)
        sketches[word_indices[word_starts]] = np.bitwise_xor.reduceat(
            np.uint64(1) << (self.hashes & np.uint64(63)), word_starts
        )
        return sketches.reshape(-1, num_words)


@dataclass(frozen=True)
class BlockKeys:
    """Join keys for the blocks of wide parity sketches.

    Sketch ``j`` belongs to set ``owners[j]``, is built for size band ``bands[j]`` and has ``counts[j]`` consecutive
    ``keys``. A similar set in that band shares at least ``needed[j]`` of them. A key's lowest bit is its band's parity.
    """

    keys: np.ndarray
    owners: np.ndarray
    bands: np.ndarray
    counts: np.ndarray
    needed: np.ndarray

    @staticmethod
    def of(shingle_sets: ShingleSets, percent: int) -> BlockKeys:
        """Compute each set's block keys for its own size band and any lower band that could contain a similar set.

        The sketch has a bit for every hash value, so unrelated sets do not match on any non-empty block.
        It is never materialized: a block's key is the XOR of a random code for each set bit.
        """
        growth_factor = max(2, -(-100 // percent))
        band_limits = growth_factor ** np.arange(
            math.ceil(math.log(2**31, growth_factor)) + 1
        )
        non_empty = np.flatnonzero(shingle_sets.sizes)
        max_bands = np.searchsorted(band_limits, shingle_sets.sizes[non_empty])
        min_bands = np.searchsorted(
            band_limits, -(-shingle_sets.sizes[non_empty] * percent // 100)
        )
        owners = np.repeat(non_empty, max_bands - min_bands + 1)
        bands = ranges(min_bands, max_bands - min_bands + 1)
        sizes = shingle_sets.sizes[owners]
        budgets = np.minimum(sizes, band_limits[bands]) * (100 - percent) // percent
        num_blocks = np.maximum(
            _BLOCKS_PER_DIFFERENCE
            * (band_limits[bands] * (100 - percent) // percent + 1),
            _MIN_BLOCKS,
        )

        hashes = shingle_sets.hashes[ranges(shingle_sets.bounds[owners], sizes)]
        sketch_ids = lengths_to_segment_ids(sizes)
        block_starts = run_starts(
            (hashes >> _HALF_HASH_BITS) * np.repeat(num_blocks.astype(np.uint64), sizes)
            >> _HALF_HASH_BITS,
            sketch_ids,
        )
        block_hashes = np.bitwise_xor.reduceat(mix64(hashes), block_starts)
        sketch_ids = sketch_ids[block_starts]
        counts = np.bincount(sketch_ids, minlength=len(owners))
        # Two sketches this sparse may match only on empty blocks, so add a sentinel key to represent those blocks.
        sparse_sketches = np.flatnonzero(counts <= budgets)
        block_hashes = np.insert(
            block_hashes, lengths_to_offsets(counts)[sparse_sketches], 0
        )
        counts[sparse_sketches] += 1
        key_bands = np.repeat(bands.astype(np.uint64), counts)
        keys = (block_hashes + key_bands * GOLDEN_RATIO_64) & ~np.uint64(
            1
        ) | key_bands & np.uint64(1)
        return BlockKeys(
            keys.view(np.int64), owners, bands, counts, np.maximum(counts - budgets, 1)
        )


def find_spanning_links(
    shingle_sets: ShingleSets,
    classes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    percent: int,
) -> list[tuple[int, int]]:
    """Return a spanning forest of verified links that connects all similar ``left`` and ``right`` sets.

    Sets in the same class are already connected and are skipped. Other pairs are compared by sketch first, and their
    exact Jaccard similarity is computed only if the Hamming distance does not rule out a match.
    """
    sketches = shingle_sets.folded_sketches()
    sizes = shingle_sets.sizes
    classes = classes.copy()
    links = []
    for source in left:
        candidates = right[classes[right] != classes[source]]
        distances = np.bitwise_count(sketches[candidates] ^ sketches[source]).sum(
            axis=1, dtype=np.int64
        )
        may_match = distances * (100 + percent) <= (100 - percent) * (
            sizes[candidates] + sizes[source]
        )
        candidates = candidates[may_match][np.argsort(distances[may_match])]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            intersection_size = len(
                np.intersect1d(
                    shingle_sets.members(source),
                    shingle_sets.members(candidate),
                    assume_unique=True,
                )
            )
            if 100 * intersection_size >= percent * (
                sizes[source] + sizes[candidate] - intersection_size
            ):
                links.append((source, candidate))
                classes[classes == classes[candidate]] = classes[source]
                candidates = candidates[classes[candidates] != classes[source]]
    return links
