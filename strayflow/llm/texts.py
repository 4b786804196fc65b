"""Store a batch of texts in one byte buffer for vectorized word splitting and hashing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strayflow.llm.vectorized import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    ranges,
    batch_by_size,
)

CHUNK_BYTES = 1 << 19
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a buffer. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated texts, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Create a view of a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return TextBuffer(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return TextBuffer(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def chunks(
        self, max_bytes: int = CHUNK_BYTES
    ) -> Iterator[tuple[slice, TextBuffer]]:
        """Yield chunks of whole texts sized for the CPU cache, each with its row slice."""
        for rows in batch_by_size(self.bounds, max_bytes):
            bounds = self.bounds[rows.start : rows.stop + 1]
            yield rows, TextBuffer(
                self.data[bounds[0] : bounds[-1]], bounds - bounds[0]
            )

    def lowered(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased."""
        is_upper = (self.data - np.uint8(ord("A"))) < 26
        return TextBuffer(
            self.data + is_upper.view(np.uint8) * np.uint8(32), self.bounds
        )

    def visible(self) -> np.ndarray:
        """Return a boolean mask of the bytes that are not ASCII whitespace."""
        return (self.data != 0x20) & ((self.data - np.uint8(0x09)) > 4)

    def words(self) -> Spans:
        return self.runs(self.visible())

    def runs(self, mask: np.ndarray, cuts: np.ndarray | None = None) -> Spans:
        """Return the maximal runs in each text where ``mask`` is true, also splitting before each position in ``cuts``."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        if cuts is not None:
            continues_run[cuts] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(starts, ends - starts, np.searchsorted(starts, self.bounds))

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each span's full contents, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        hashes = (
            mix64(blocks[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_idx = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_idx] - 1) // 8
        span_idx = np.repeat(long_idx, n_extra_blocks)
        offsets = 8 * ranges(1, n_extra_blocks)
        block_hashes = mix64(
            blocks[starts[span_idx] + offsets]
            & _LOW_BYTES[np.minimum(lengths[span_idx] - offsets, 8)]
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(block_hashes + offsets.astype(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(n_extra_blocks)[:-1],
        )
        return mix64(hashes)


def find_indices(keys: pa.Array, values: pa.Array, missing: int) -> np.ndarray:
    """Return each key's index in ``values``, or ``missing``. The hash table holds only ``keys``, a small, distinct set."""
    matches = pc.index_in(values, keys)
    indices = np.full(len(keys), missing)
    indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
        matches.is_valid()
    ).to_numpy()
    return indices
