"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

Spill files are anonymous temporary files in Spark's local directory and are deleted when the task ends. No state
outlives the task, so it can safely be retried after executor loss.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from strayflow.llm.vectorized import run_starts


@dataclass(frozen=True)
class SpillableStorage:
    """Allocator that memory-maps arrays above ``memory_bytes``. All arrays are processed ``block`` items at a time."""

    memory_bytes: int = 8 << 20
    block: int = 1 << 16

    def zeros(self, size: int, dtype) -> np.ndarray:
        if size * np.dtype(dtype).itemsize <= self.memory_bytes:
            return np.zeros(size, dtype)
        with self._file() as spill_file:
            return np.asarray(np.memmap(spill_file, dtype, "w+", shape=size))

    def concatenate(self, arrays: Iterable[np.ndarray], dtype) -> np.ndarray:
        """Concatenate a stream of arrays on disk. The arrays must contain at least one element in total."""
        with self._file() as spill_file:
            for array in arrays:
                spill_file.write(array.astype(dtype, copy=False))
            spill_file.flush()
            return np.asarray(np.memmap(spill_file, dtype, "r"))

    def blocks(self, size: int) -> list[slice]:
        return [
            slice(start, min(start + self.block, size))
            for start in range(0, size, self.block)
        ]

    @staticmethod
    def _file():
        return tempfile.TemporaryFile(
            dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        )


class PriorityGroups:
    """Priorities grouped by value using a stable sort.

    ``order`` is the sort permutation. ``distinct``, ``firsts`` and ``counts`` give each group's value, start and size.
    """

    def __init__(self, priorities: np.ndarray) -> None:
        if priorities.itemsize <= 2:
            self.order = priorities.argsort(kind="stable")
            sorted_priorities = priorities.take(self.order)
        else:
            packed = priorities.astype(np.int64) << 24 | np.arange(len(priorities))
            packed.sort()
            self.order = packed & 0xFFFFFF
            sorted_priorities = packed >> 24
        self.firsts = run_starts(sorted_priorities)
        self.distinct = sorted_priorities.take(self.firsts)
        self.counts = (
            np.concatenate([self.firsts[1:], [len(sorted_priorities)]]) - self.firsts
        )


class BucketQueue:
    """A monotone priority queue of ``(position, prefix)`` tuples, FIFO within each priority.

    Bucket sizes are known in advance, so each priority is assigned a contiguous range of one disk-backed array.
    Pushes append to these buckets and pops scan the array sequentially, leaving it sorted.
    """

    def __init__(
        self,
        bucket_sizes: np.ndarray,
        position_dtype,
        prefix_dtype,
        storage: SpillableStorage,
    ) -> None:
        self._block = storage.block
        self._filled = storage.zeros(len(bucket_sizes), position_dtype)
        self._heads = storage.zeros(len(bucket_sizes) + 1, position_dtype)
        np.cumsum(bucket_sizes, dtype=position_dtype, out=self._heads[1:])
        self.positions = storage.zeros(int(self._heads[-1]), position_dtype)
        self.positions.fill(-1)
        self.prefixes = (
            storage.zeros(len(self.positions), prefix_dtype) if prefix_dtype else None
        )

    def extent(self, priority: int) -> tuple[int, int, int]:
        """Return the start offset, next write offset and end offset of the bucket for ``priority``."""
        start = int(self._heads[priority])
        return (
            start,
            start + int(self._filled[priority]),
            int(self._heads[int(priority) + 1]),
        )

    def is_unused(self, priorities: np.ndarray) -> np.ndarray:
        return self._filled.take(priorities) == 0

    def push(
        self, groups: PriorityGroups, positions: np.ndarray, prefixes: np.ndarray | None
    ) -> None:
        """Append tuples to their buckets. The tuples must already be sorted in the order of ``groups``."""
        fill_counts = self._filled.take(groups.distinct)
        slots = (
            self._heads.take(groups.distinct) + fill_counts - groups.firsts
        ).repeat(groups.counts)
        slots += np.arange(len(positions))
        self._filled[groups.distinct] = fill_counts + groups.counts
        self.positions[slots] = positions
        if prefixes is not None:
            self.prefixes[slots] = prefixes

    def drain(self) -> Iterator[slice]:
        """Pop tuples in batches, allowing pushes between batches.

        Each yielded slice covers up to one block of tuples that no later push can precede.
        """
        start, lookahead = 0, 1
        while start < len(self.positions):
            is_unfilled = self.positions[start : start + lookahead] < 0
            num_ready = (
                int(is_unfilled.argmax()) if is_unfilled.any() else len(is_unfilled)
            )
            if not num_ready:
                raise RuntimeError("fewer tuples were pushed than announced")
            yield slice(start, start + num_ready)
            start = start + num_ready
            lookahead = min(4 * num_ready + 1024, self._block)
