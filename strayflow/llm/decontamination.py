"""Detect benchmark contamination by approximate string matching, using q-gram filtering and banded alignment.

By the q-gram lemma, a pattern of ``n`` characters and a substring within edit distance ``k`` share at least
``n + 1 - q * (k + 1)`` q-grams, all within ``k + 1`` adjacent diagonals (Jokinen and Ukkonen, 1991). Shared q-grams
are counted in a sliding window over overlapping diagonal bands (Rasmussen, Stoye and Myers, 2006), and only
candidates that reach this threshold are aligned. The filter has no false negatives, and the corpus is not shuffled.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import reduce
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strayflow.llm.frames import (
    select_id_and_text,
    drop_null_ids,
    repartition_texts,
    stored,
)
from strayflow.llm.texts import TextBuffer
from strayflow.llm.vectorized import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    run_starts,
    batch_by_size,
)
from strayflow.llm.workers import releasing_memory
from strayflow.operators.partitions import spread

DEFAULT_PAGE_BYTES = 2 << 20
_LEAK_SCHEMA = "struct<item_id: long, edits: long, start: long, end: long>"
_HASH_BASE = np.uint32(0x9E3779B1)
_HITS_AT_ONCE = 1 << 20
_BANDS_AT_ONCE = 4096
_SPACE = ord(" ")


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds that define a benchmark leak.

    Texts are normalized by lowercasing them and collapsing each run of non-alphanumeric characters to one space.
    Every substring of an item with at least ``window`` normalized characters is a pattern; a shorter item is a single
    pattern. A document leaks the item if it contains a pattern with at most ``error_rate`` edits per character.
    The default window covers a quote of thirteen short words. Items shorter than ``min_length`` would match by chance
    and are ignored. ``q`` affects only the efficiency of the filter, not which items are found.
    """

    error_rate: float = 0.08
    q: int = 8
    window: int = 50
    min_length: int = 40

    def __post_init__(self) -> None:
        lengths = np.arange(self.min_length, 2 * self.window)
        if (
            self.min_length > self.window
            or self.q < 1
            or self.error_rate < 0
            or self.shared_grams(lengths).min() < 1
        ):
            raise ValueError(
                "a match must be sure to share a q-gram: lower q or error_rate, or raise min_length"
            )

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        return np.floor(lengths * self.error_rate + 1e-9).astype(np.int64)

    def shared_grams(self, lengths: np.ndarray) -> np.ndarray:
        return lengths + 1 - self.q * (self.edits(lengths) + 1)

    def decisive_lengths(self) -> np.ndarray:
        """Return the pattern lengths that suffice to detect any match of at least ``window`` characters.

        A match of two windows or more can be split in two, and one part has an error rate no higher than the whole.
        Below that, only the shortest length for each edit budget needs to be checked.
        """
        lengths = np.arange(self.window, 2 * self.window)
        return lengths[run_starts(self.edits(lengths))]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchCriteria = MatchCriteria(),
    page_bytes: int = DEFAULT_PAGE_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id`` and ``leaks``, an array with one entry per leaked benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each entry contains the ``item_id``, the minimum
    ``edits`` of any matching pattern, and the code point range [``start``, ``end``) that covers its matches.
    Null and empty texts never match, and items with a null id are ignored. Duplicate items count once, while
    duplicate documents each produce a row.

    A benchmark larger than ``page_bytes`` is broadcast in pages, with one corpus scan per page. Each task's index
    uses about 100 times the page size, so set it as high as executor memory allows.
    """
    texts_df = repartition_texts(docs)
    pages = _paginate_benchmark(benchmark, page_bytes)
    if len(pages) == 1:
        return texts_df.select(
            "doc_id", _find_page_leaks(pages[0], tolerance).alias("leaks")
        )
    page_leak_dfs = (
        texts_df.select(
            "doc_id", F.explode(_find_page_leaks(page, tolerance)).alias("leak")
        )
        for page in pages
    )
    leaks_df = reduce(DataFrame.union, [stored(df, "leaks") for df in page_leak_dfs])
    leaks_df = leaks_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("leak")).alias("leaks")
    )
    joined_df = (
        select_id_and_text(docs).select("doc_id").join(leaks_df, "doc_id", "left")
    )
    return joined_df.withColumn("leaks", F.coalesce("leaks", F.array()))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchCriteria = MatchCriteria(),
    page_bytes: int = DEFAULT_PAGE_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` with no benchmark leaks, including rows with null text."""
    pages = _paginate_benchmark(benchmark, page_bytes)
    if len(pages) == 1:
        return spread(drop_null_ids(docs)).filter(
            F.size(_find_page_leaks(pages[0], tolerance)) == 0
        )
    contaminated_df = find_leaks(docs, benchmark, tolerance, page_bytes).filter(
        F.size("leaks") > 0
    )
    return (
        drop_null_ids(docs)
        .join(contaminated_df.select("doc_id"), "doc_id", "left_anti")
        .select(docs["*"])
    )


def _paginate_benchmark(benchmark: DataFrame, page_bytes: int) -> list[DataFrame]:
    """Recursively hash-partition items by id until each page is small enough to broadcast or has a single item."""
    items_df = (
        benchmark.select(F.col("item_id").cast("long"), "text").dropna().distinct()
    )

    def split_page(page: DataFrame, depth: int) -> list[DataFrame]:
        size_bytes, min_id, max_id = page.agg(
            F.sum(F.octet_length("text") + 8), F.min("item_id"), F.max("item_id")
        ).first()
        if min_id == max_id or size_bytes <= page_bytes:
            return [page] if size_bytes or not depth else []
        num_buckets = 5 * size_bytes // (4 * page_bytes) + 1
        bucket = F.pmod(F.xxhash64("item_id", F.lit(depth)), F.lit(num_buckets))
        return [
            subpage
            for i in range(num_buckets)
            for subpage in split_page(page.filter(bucket == i), depth + 1)
        ]

    return split_page(items_df, 0)


def _find_page_leaks(page: DataFrame, tolerance: MatchCriteria) -> Column:
    """Return a column expression that searches ``text`` for leaks from one page of benchmark items."""
    broadcast_items = page.sparkSession.sparkContext.broadcast(
        page.withColumn("text", F.make_valid_utf8("text")).toArrow()
    )

    @releasing_memory
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = PatternIndex(broadcast_items.value, tolerance)
        for batch in batches:
            yield pa.concat_arrays(
                [index.leaks(texts) for _, texts in TextBuffer.of(batch).chunks()]
            )

    search_udf = F.arrow_udf(search, f"array<{_LEAK_SCHEMA}>")
    # Mark the UDF nondeterministic so Spark neither re-evaluates it for a filter nor pushes it below the repartition.
    return search_udf.asNondeterministic()(F.make_valid_utf8("text"))


def _build_normalization_table() -> np.ndarray:
    """Build a lookup table that maps alphanumeric code points to lowercase and all others to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table = np.where(
        np.strings.isalnum(code_points.view("U1")), code_points, np.uint32(_SPACE)
    )
    uppercase = np.flatnonzero(np.strings.istitle(table.view("U1")))
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table


def _merge_matches(
    text: np.ndarray,
    item_id: np.ndarray,
    edits: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> np.ndarray:
    """Aggregate the five columns to one match per (text, item), with the minimum edits and the enclosing span."""
    order = np.lexsort((item_id, text))
    group_starts = run_starts(text[order], item_id[order])
    minimums = [
        np.minimum.reduceat(column[order], group_starts)
        for column in (text, item_id, edits, start)
    ]
    return np.stack([*minimums, np.maximum.reduceat(end[order], group_starts)])


class PatternIndex:
    """A chained hash table with one entry per q-gram occurrence in a page of benchmark items.

    Items are concatenated, so an offset identifies both the item and the position within it.
    """

    def __init__(self, items: pa.Table, tolerance: MatchCriteria) -> None:
        self._tolerance = tolerance
        self._q = tolerance.q
        self._folding = _build_normalization_table()
        self._symbols, bounds, _ = self._fold(TextBuffer.of(items["text"]))
        sizes = np.diff(bounds)
        self._item_at = lengths_to_segment_ids(sizes)
        sizes[sizes > 0] -= self._symbols[bounds[1:][sizes > 0] - 1] == _SPACE
        self._item_ids = items["item_id"].to_numpy()
        self._starts = bounds[:-1]
        self._sizes = sizes
        self._shortest = np.minimum(sizes, tolerance.window)
        self._lengths = tolerance.decisive_lengths()
        is_indexed = sizes >= tolerance.min_length
        self._fewest_hits = int(
            tolerance.shared_grams(
                np.append(self._shortest[is_indexed], self._lengths)
            ).min()
        )
        self._longest = int(self._lengths[-1])
        self._strip_bits = int(tolerance.edits(self._lengths[-1])).bit_length()
        self._width = 2 << self._strip_bits

        offsets = ranges(self._starts[is_indexed], sizes[is_indexed] - self._q + 1)
        hashes = self._gram_hashes(self._symbols)[offsets]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._offset = offsets[order]
        slot_bits = min(len(hashes).bit_length() + 5, 23)
        self._shift = np.uint32(32 - slot_bits)
        self._chains = lengths_to_offsets(
            np.bincount(self._hashes >> self._shift, minlength=1 << slot_bits)
        ).astype(np.int32)
        self._occupied = np.diff(self._chains) > 0

    def leaks(self, texts: TextBuffer) -> pa.Array:
        """Return the list of leaks found in each text."""
        symbols, bounds, to_source_pos = self._fold(texts)
        matches = [np.empty((5, 0), np.int64)]
        for offsets, band_starts in self._promising_bands(symbols):
            for batch_start in range(0, len(offsets), _BANDS_AT_ONCE):
                batch = slice(batch_start, batch_start + _BANDS_AT_ONCE)
                matches.append(
                    self._matches(symbols, bounds, offsets[batch], band_starts[batch])
                )
        text_idx, item_id, edits, start, end = _merge_matches(*np.hstack(matches))
        columns = {
            "item_id": item_id,
            "edits": edits,
            "start": to_source_pos(start, text_idx),
            "end": to_source_pos(end - 1, text_idx) + 1,
        }
        list_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            list_offsets,
            pa.StructArray.from_arrays(list(columns.values()), list(columns)),
        )

    def _fold(self, texts: TextBuffer):
        """Return the normalized code points, the text boundaries, and a function mapping back to source positions."""
        code_points = np.frombuffer(
            str(texts.data, "utf-8").encode("utf-32-le"), np.uint32
        )
        bounds = texts.bounds - np.searchsorted(
            np.flatnonzero((texts.data & 0xC0) == 0x80), texts.bounds
        )
        normalized = self._folding.take(code_points)
        follows_alnum = np.concatenate([[False], normalized != _SPACE])
        follows_alnum[bounds] = False
        source_idx = np.flatnonzero((normalized != _SPACE) | follows_alnum[:-1])
        return (
            normalized.take(source_idx),
            np.searchsorted(source_idx, bounds),
            lambda pos, text_idx: source_idx[pos] - bounds[text_idx],
        )

    def _gram_hashes(self, symbols: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(symbols) - self._q + 1, 0), np.uint32)
        for i in range(self._q):
            hashes += symbols[i : i + len(hashes)]
            hashes *= _HASH_BASE
        return hashes

    def _promising_bands(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the offsets of patterns that meet the q-gram threshold in a band, and each band's start in the texts.

        Diagonals are grouped into strips wider than the edit budget. Each band spans a strip and its predecessor.
        Hash collisions can only increase a hit count.
        """
        hashes = self._gram_hashes(symbols)
        positions = np.flatnonzero(self._occupied.take(hashes >> self._shift))
        slots = hashes[positions] >> self._shift
        chain_starts = self._chains[slots]
        chain_lengths = self._chains[slots + 1] - chain_starts
        carried_positions = carried_offsets = prev_starts = pending = np.empty(
            0, np.int64
        )
        for batch in batch_by_size(lengths_to_offsets(chain_lengths), _HITS_AT_ONCE):
            pos = np.repeat(positions[batch], chain_lengths[batch])
            entry = ranges(chain_starts[batch], chain_lengths[batch])
            hit_idx = np.flatnonzero(hashes[pos] == self._hashes[entry])
            pos = np.append(carried_positions, pos[hit_idx])
            offset = np.append(carried_offsets, self._offset[entry[hit_idx]])
            keys = (
                pos - offset + len(self._symbols)
            ) >> self._strip_bits << 32 | offset
            starts = self._dense_starts(np.sort(np.append(keys, keys + (1 << 32))))
            # Deduplicate against the previous batch, since carried-over hits produce the same starts again.
            prev_starts, pending = starts, np.append(
                pending, np.setdiff1d(starts, prev_starts, assume_unique=True)
            )
            if len(pending) >= _BANDS_AT_ONCE or batch.stop == len(positions):
                band = pending >> 32
                start = pending & 0xFFFFFFFF
                pending = pending[:0]
                yield start, start + ((band - 1) << self._strip_bits) - len(
                    self._symbols
                )
            carry_mask = pos >= positions[batch.stop - 1] - self._longest - self._width
            carried_positions = pos[carry_mask]
            carried_offsets = offset[carry_mask]

    def _dense_starts(self, hits: np.ndarray) -> np.ndarray:
        """Return the starts of patterns covering enough sorted ``hits``. Both are packed as ``band << 32 | offset``."""
        lead_hits = hits[self._fewest_hits - 1 :]
        first_idx = np.flatnonzero(
            lead_hits - hits[: len(lead_hits)] <= self._longest - self._q
        )
        offsets = hits[first_idx] & 0xFFFFFFFF
        item_idx = self._item_at[offsets]
        lengths = np.minimum(self._lengths[:, None], self._sizes[item_idx])
        last_idx = first_idx + self._tolerance.shared_grams(lengths) - 1
        min_start = np.where(
            last_idx < len(hits),
            hits.take(last_idx, mode="clip") + self._q - lengths,
            hits[first_idx] + 1,
        ).min(axis=0)
        # Emit each start only for the first hit at or after it, and only if a pattern still fits within the item.
        item_start = hits[first_idx] - offsets + self._starts[item_idx]
        min_start = np.maximum.reduce(
            [min_start, np.where(first_idx > 0, hits[first_idx - 1] + 1, 0), item_start]
        )
        max_start = np.minimum(
            hits[first_idx],
            item_start + self._sizes[item_idx] - self._shortest[item_idx],
        )
        return ranges(min_start, np.maximum(max_start - min_start + 1, 0))

    def _matches(
        self,
        symbols: np.ndarray,
        bounds: np.ndarray,
        offsets: np.ndarray,
        low: np.ndarray,
    ) -> np.ndarray:
        """Return the text index, item id, edits, start and end of the matches in the given candidate bands."""
        # Hit counting ignores text boundaries, so align each band against every text it overlaps.
        first_text = np.maximum(np.searchsorted(bounds, low, "right") - 1, 0)
        num_texts = (
            np.minimum(
                np.searchsorted(bounds, low + self._longest + self._width),
                len(bounds) - 1,
            )
            - first_text
        )
        band_idx, text_idx = lengths_to_segment_ids(num_texts), ranges(
            first_text, num_texts
        )
        length, edits, end = self._align(
            symbols,
            offsets[band_idx],
            low[band_idx],
            bounds[text_idx],
            bounds[text_idx + 1],
        )
        band_idx, text_idx, length, edits, end = (
            column[length > 0] for column in (band_idx, text_idx, length, edits, end)
        )
        end = np.minimum(end, bounds[text_idx + 1])
        start = np.maximum(end - length - edits, bounds[text_idx])
        return _merge_matches(
            text_idx,
            self._item_ids[self._item_at[offsets[band_idx]]],
            edits,
            start,
            end,
        )

    def _align(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        low: np.ndarray,
        text_start: np.ndarray,
        text_end: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the length, edits and end of the shortest match at each offset, in the band starting at ``low``.

        The length is 0 if there is no match. Alignment is vectorized across bands, one pattern character per step.
        A band is pruned once it matches or exceeds its edit budget.
        """
        item_idx = self._item_at[offsets]
        max_length = np.minimum(
            self._starts[item_idx] + self._sizes[item_idx] - offsets, self._longest
        )
        min_length = self._shortest[item_idx]
        max_edits = self._tolerance.edits(max_length)
        length, edits, end = np.zeros((3, len(offsets)), np.int64)
        active = np.arange(len(offsets))
        costs = np.zeros(
            (self._width, len(offsets)), np.min_scalar_type(self._longest + self._width)
        )

        def read_symbols(steps: np.ndarray | int) -> np.ndarray:
            pos = low[active] + steps
            return symbols.take(pos, mode="clip") * (
                (pos >= text_start[active]) & (pos < text_end[active])
            )

        text_window = read_symbols(np.arange(-1, self._width - 1)[:, None])
        for row in range(1, self._longest + 1):
            text_window = np.vstack(
                [text_window[1:], read_symbols(row + self._width - 2)]
            )
            next_costs = costs + (
                text_window != self._symbols[offsets[active] + row - 1]
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            for gap in (1 << bit for bit in range(self._strip_bits)):
                np.minimum(
                    next_costs[gap:], next_costs[:-gap] + gap, out=next_costs[gap:]
                )
            costs = next_costs
            min_cost = next_costs.min(axis=0)
            is_match = (min_length[active] <= row) & (
                min_cost <= self._tolerance.edits(row)
            )
            matched = active[is_match]
            length[matched], edits[matched], end[matched] = (
                row,
                min_cost[is_match],
                low[matched] + row + costs[:, is_match].argmin(axis=0),
            )
            remaining = np.flatnonzero(
                ~is_match & (min_cost <= max_edits[active]) & (row < max_length[active])
            )
            if not len(remaining):
                break
            if len(remaining) < len(active):
                active, costs, text_window = (
                    active[remaining],
                    costs.take(remaining, axis=1),
                    text_window.take(remaining, axis=1),
                )
        return length, edits, end
