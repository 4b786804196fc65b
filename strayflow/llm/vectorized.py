"""Vectorized NumPy utilities for ragged arrays, shared by several operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def batch_by_size(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Batch consecutive segments up to a total of ``max_size``. An oversized segment gets its own batch."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


class PerfectHashMap:
    """Static map from distinct 64-bit keys to numbers. Keys are not stored, so only known keys may be looked up.

    Each level is a hash table of the keys that do not collide. Colliding keys read NaN and fall through to the next.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self._levels = []
        keys = mix64(keys.view(np.uint64))
        while len(keys):
            table = np.full(2 << len(keys).bit_length(), np.nan)
            slots = self._slots(keys, table)
            collision_free = np.bincount(slots).take(slots) == 1
            table[slots[collision_free]] = values[collision_free]
            self._levels.append(table)
            keys = keys[~collision_free] * GOLDEN_RATIO_64
            values = values[~collision_free]

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._look_up(mix64(keys.view(np.uint64)), 0)

    def _look_up(self, keys: np.ndarray, level: int) -> np.ndarray:
        values = self._levels[level].take(self._slots(keys, self._levels[level]))
        miss_indices = np.flatnonzero(np.isnan(values))
        if len(miss_indices):
            values[miss_indices] = self._look_up(
                keys.take(miss_indices) * GOLDEN_RATIO_64, level + 1
            )
        return values

    @staticmethod
    def _slots(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(65 - len(table).bit_length())).view(np.int64)
