"""Build the suffix array and longest common prefix (LCP) array of one shard with external-memory SA-IS.

A suffix is *S-type* if it is smaller than the next one and *L-type* otherwise; an S-type suffix after an L-type one is
an *LMS* suffix, or seed. Sorted LMS suffixes induce the order of the L-type suffixes, which induce the order of the
S-type ones. The LMS suffixes are sorted by naming the LMS substrings and recursing on the reduced text (Nong, Zhang
and Chan, 2009). As in Bingmann, Fischer and Osipov (2013), induction uses disk-backed priority queues, and each tuple
stores its LCP with its predecessor. Symbols are read from the memory-mapped text rather than stored in the tuples.
A task holds only a fixed number of blocks and small arrays in memory, regardless of shard size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from strayflow.llm.external import BucketQueue, PriorityGroups, SpillableStorage

MAX_PREFIX = np.iinfo(np.int16).max - 1
Tuples = tuple[np.ndarray, "np.ndarray | None"]


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, storage: SpillableStorage
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``text`` and each suffix's LCP with its predecessor, capped at ``max_lcp``.

    Symbols must be less than ``alphabet_size``, and the text must end with a unique 0 sentinel.
    """
    if len(text) == 1:
        return np.zeros(1, np.int32), np.zeros(1, np.int16)
    level = _RecursionLevel(text, alphabet_size, max_lcp, storage)
    names, num_distinct = level.name_seeds()
    if num_distinct < len(names):
        # Each name covers at least two symbols, so the LCP cap can be halved.
        reduced_sa, reduced_lcps = sort_suffixes(
            names, num_distinct, (max_lcp + 1) // 2, storage
        )
    else:
        reduced_sa = storage.zeros(len(names), names.dtype)
        reduced_lcps = storage.zeros(len(names), np.int16)
        for block in storage.blocks(len(names)):
            reduced_sa[names[block]] = np.arange(block.start, block.stop)
    return level.induce(
        level.sorted_seeds(reduced_sa, reduced_lcps), with_prefixes=True
    )


class _RecursionLevel:
    """One level of the SA-IS recursion. A suffix's bucket key is twice its first symbol, plus one if it is S-type."""

    def __init__(
        self,
        text: np.ndarray,
        alphabet_size: int,
        max_lcp: int,
        storage: SpillableStorage,
    ) -> None:
        self._text = text
        self._limit = max_lcp
        self._storage = storage
        self._index_type = np.int32 if len(text) < 1 << 30 else np.int64
        self._keys = storage.zeros(
            len(text), np.uint16 if alphabet_size <= 1 << 15 else self._index_type
        )
        self._runs = storage.zeros(len(text), np.int16)
        self._longest_runs = storage.zeros(2 * alphabet_size, np.int16)
        self._key_counts = storage.zeros(2 * alphabet_size, self._index_type)
        self._classify()

        self._seeds = storage.concatenate(
            map(self._seeds_in, storage.blocks(len(text) - 1)), self._index_type
        )
        self._falling_and_seed_counts = storage.zeros(
            2 * alphabet_size, self._index_type
        )
        self._falling_and_seed_counts[::2] = self._key_counts[::2]
        for block in storage.blocks(len(self._seeds)):
            np.add.at(
                self._falling_and_seed_counts,
                self._keys.take(self._seeds[block]),
                self._index_type(1),
            )

    def _classify(self) -> None:
        """Compute each suffix's bucket key and the run length of its first symbol, scanning right to left."""
        text = self._text
        keys = self._keys
        run_lengths = self._runs
        keys[-1] = run_lengths[-1] = self._key_counts[1] = 1
        for block in reversed(self._storage.blocks(len(text) - 1)):
            symbols = text[block]
            next_symbols = text[block.start + 1 : block.stop + 1]
            is_s_type = np.append(symbols < next_symbols, bool(keys[block.stop] & 1))
            repeats = np.flatnonzero(symbols == next_symbols)
            last_repeats = np.flatnonzero(np.diff(repeats, append=-1) != 1)
            ends = np.repeat(
                repeats[last_repeats] + 1, np.diff(last_repeats, prepend=-1)
            )
            is_s_type[repeats] = is_s_type[ends]
            keys[block] = symbols.astype(keys.dtype) * 2 + is_s_type[:-1]
            run_lengths[block] = 1
            run_lengths[block.start + repeats] = np.minimum(
                ends - repeats + run_lengths[block.start + ends], self._limit
            )
            np.add.at(self._key_counts, keys[block], self._index_type(1))
            np.maximum.at(self._longest_runs, keys[block], run_lengths[block])

    def _seeds_in(self, block: slice) -> np.ndarray:
        is_s_type = self._keys[block.start : block.stop + 1] & 1
        return np.flatnonzero(is_s_type[1:] > is_s_type[:-1]) + block.start + 1

    def name_seeds(self) -> tuple[np.ndarray, int]:
        """Return the name (dense rank) of each LMS substring and the number of distinct names."""
        lms, storage = self._seeds, self._storage
        positions, _ = self.induce(
            ((lms[block], None) for block in storage.blocks(len(lms))),
            with_prefixes=False,
        )
        lms_ids = storage.zeros(len(positions), lms.dtype)
        names = storage.zeros(len(lms), lms.dtype)
        for block in storage.blocks(len(lms)):
            lms_ids[lms[block]] = np.arange(block.start, block.stop) + 1
        prev_index = len(lms) - 1
        for block in storage.blocks(len(positions) - 1):
            lms_indices = lms_ids.take(positions[1:][block])
            lms_indices = np.concatenate(
                [[prev_index], lms_indices[lms_indices > 0] - 1]
            )
            starts = lms.take(lms_indices)
            lengths = lms.take(lms_indices + 1, mode="clip") - starts + 1
            max_lengths = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
            is_new_name = (
                self._common_prefix(starts[1:], starts[:-1], max_lengths) < lengths[1:]
            )
            names[lms_indices[1:]] = names[prev_index] + np.cumsum(is_new_name)
            prev_index = lms_indices[-1]
        return names, int(names[prev_index]) + 1

    def sorted_seeds(
        self, reduced_sa: np.ndarray, reduced_lcps: np.ndarray
    ) -> Iterator[Tuples]:
        """Map the reduced text's suffix and LCP arrays back to sorted LMS positions and their LCPs.

        Each LCP spans the fully matching LMS substrings plus the common prefix of the next pair.
        """
        yield self._seeds[-1:], np.zeros(1, np.int16)
        for block in self._storage.blocks(len(reduced_sa) - 1):
            current = reduced_sa[1:][block]
            previous = reduced_sa[block]
            num_matched = reduced_lcps[1:][block]
            starts = self._seeds.take(current)
            tail_starts = self._seeds.take(current + num_matched)
            base_lcps = np.minimum(tail_starts - starts, self._limit)
            tail_lcps = self._common_prefix(
                tail_starts,
                self._seeds.take(previous + num_matched),
                self._limit - base_lcps,
            )
            yield starts, (base_lcps + tail_lcps).astype(np.int16)

    def _common_prefix(
        self, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        lcps = np.zeros(len(left), left.dtype)
        active, offset = np.flatnonzero(max_lengths), 0
        while len(active):
            left_symbols, right_symbols = (
                self._text.take(starts.take(active) + offset)
                for starts in (left, right)
            )
            active = active[left_symbols == right_symbols]
            offset += 1
            lcps[active] = offset
            active = active[max_lengths.take(active) > offset]
        return lcps

    def induce(self, lms_batches: Iterable[Tuples], with_prefixes: bool) -> Tuples:
        """Induce the order of all suffixes with a forward L-type pass and a backward S-type pass.

        The result is only partially sorted unless ``lms_batches`` is in suffix order.
        """
        l_queue = self._sweep(
            lms_batches, self._falling_and_seed_counts, False, with_prefixes
        )
        s_queue = self._sweep(
            self._falling_in_reverse(l_queue),
            self._key_counts[::-1],
            True,
            with_prefixes,
        )
        if not with_prefixes:
            return s_queue.positions[::-1], None
        lcps = self._storage.zeros(len(self._text), np.int16)
        lcps[1:] = s_queue.prefixes[:0:-1]
        return s_queue.positions[::-1], lcps

    def _falling_in_reverse(self, queue: BucketQueue) -> Iterator[Tuples]:
        for block in reversed(self._storage.blocks(len(queue.positions))):
            keys = self._keys.take(queue.positions[block])
            slots = np.flatnonzero((keys & 1 == 0) | (keys == 1))[::-1] + block.start
            lcps = (
                None
                if queue.prefixes is None
                else queue.prefixes.take(slots + 1, mode="clip")
            )
            yield queue.positions.take(slots), lcps

    def _sweep(
        self,
        batches: Iterable[Tuples],
        bucket_sizes: np.ndarray,
        is_s_pass: bool,
        with_prefixes: bool,
    ) -> BucketQueue:
        """Enqueue ``batches``, then enqueue each popped suffix's text predecessor if it has this pass's type."""
        queue = BucketQueue(
            bucket_sizes,
            self._index_type,
            np.int16 if with_prefixes else None,
            self._storage,
        )
        inducer = _LcpInducer(
            self._storage.zeros(len(bucket_sizes), self._index_type), self._limit
        )

        def group_by_priority(keys: np.ndarray) -> PriorityGroups:
            return PriorityGroups(len(bucket_sizes) - 1 - keys if is_s_pass else keys)

        for positions, lcps in batches:
            groups = group_by_priority(self._keys.take(positions))
            positions = positions.take(groups.order)
            if with_prefixes:
                # At the boundary between a symbol's L-type and S-type suffixes, the LCP is just a run of that symbol.
                lcps = lcps.take(groups.order)
                boundaries = groups.firsts[queue.is_unused(groups.distinct)]
                opposite_type_runs = self._longest_runs[
                    self._keys[positions[boundaries]] ^ 1
                ]
                lcps[boundaries] = np.minimum(
                    self._runs[positions[boundaries]], opposite_type_runs
                )
            queue.push(groups, positions, lcps)

        completed_key = 0
        for popped in queue.drain():
            predecessors = queue.positions[popped] - 1
            keys = self._keys.take(predecessors)
            parents = (
                (keys & 1 == is_s_pass) & (predecessors >= 0) & (keys != completed_key)
            ).nonzero()[0]
            if len(parents):
                groups = group_by_priority(keys.take(parents))
                parents = parents.take(groups.order)
                lcps = (
                    inducer.induce(queue.prefixes, popped, parents, groups)
                    if with_prefixes
                    else None
                )
                queue.push(groups, predecessors.take(parents), lcps)
                if self._complete_runs(queue, groups.distinct[0], popped.stop):
                    completed_key = keys[parents[0]]
            elif with_prefixes:
                inducer.remember(queue.prefixes, popped)
        return queue

    def _complete_runs(self, queue: BucketQueue, priority: int, head: int) -> bool:
        """Bulk-fill the bucket at the head of the queue if all its missing suffixes start with a longer run.

        These suffixes would otherwise induce one another in many small batches. Their order is already known: by run
        length, then by the suffix at the end of the run. Return whether the bucket was filled.
        """
        bucket_start, tail, bucket_end = queue.extent(priority)
        if not (bucket_start <= head < tail < bucket_end <= head + self._storage.block):
            return False
        if self._runs[queue.positions[head]] != self._runs[queue.positions[tail - 1]]:
            return False
        while tail < bucket_end:
            run_ends = queue.positions[head:tail]
            max_steps = min(bucket_end - tail, self._storage.block // len(run_ends))
            candidates = run_ends - np.arange(1, max_steps + 1)[:, None]
            extends_run = (
                self._keys.take(candidates, mode="clip") == self._keys[run_ends[0]]
            ) & (candidates >= 0)
            steps, run_ids = np.logical_and.accumulate(extends_run).nonzero()
            positions, lcps = candidates[steps, run_ids], None
            if queue.prefixes is not None:
                lcps = self._runs.take(np.concatenate([run_ends[-1:], positions[:-1]]))
                ties = np.flatnonzero(steps[1:] == steps[:-1])
                min_lcps = _range_minima(
                    queue.prefixes[head:tail], run_ids[ties] + 1, run_ids[ties + 1] + 1
                )
                lcps[ties + 1] = np.minimum(min_lcps + steps[ties] + 1, self._limit)
            queue.push(
                PriorityGroups(np.full(len(positions), priority)), positions, lcps
            )
            tail += len(positions)
            head = tail - np.count_nonzero(steps == max_steps - 1)
        return True


class _LcpInducer:
    """Computes the LCP values of induced suffixes.

    The LCP of adjacent suffixes in a bucket is one plus the minimum LCP popped between their parents (the suffixes
    that induced them). Earlier tuples are reduced to a monotonic stack of minima with at most ``max_lcp + 1`` entries.
    """

    def __init__(self, after_last_parent: np.ndarray, max_lcp: int) -> None:
        self._after_last_parent = after_last_parent
        self._limit = max_lcp
        self._step_ranks = np.empty(0, np.int64)
        self._step_values = np.empty(0, np.int16)

    def remember(self, lcps: np.ndarray, popped: slice) -> np.ndarray:
        """Update the monotonic stack and return its previous values followed by the popped LCPs."""
        values = np.concatenate([self._step_values, lcps[popped]])
        ranks = np.concatenate([self._step_ranks, np.arange(popped.start, popped.stop)])
        is_suffix_min = np.ones(len(values), bool)
        np.less(
            values[:-1],
            np.minimum.accumulate(values[:0:-1])[::-1],
            out=is_suffix_min[:-1],
        )
        self._step_ranks, self._step_values = (
            ranks[is_suffix_min],
            values[is_suffix_min],
        )
        return values

    def induce(
        self,
        lcps: np.ndarray,
        popped: slice,
        parents: np.ndarray,
        groups: PriorityGroups,
    ) -> np.ndarray:
        start_ranks = self._after_last_parent.take(groups.distinct)
        self._after_last_parent[groups.distinct] = parents.take(
            groups.firsts + groups.counts - 1
        ) + (popped.start + 1)
        stops = parents + (len(self._step_ranks) + 1)
        starts = np.empty_like(stops)
        starts[1:] = stops[:-1]
        starts[groups.firsts] = self._step_ranks.searchsorted(start_ranks)
        induced_lcps = np.minimum(
            _range_minima(self.remember(lcps, popped), starts, stops) + 1, self._limit
        )
        induced_lcps[groups.firsts[start_ranks == 0]] = 0
        return induced_lcps


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each ``values[start:stop]`` range using a sparse table."""
    levels = np.frexp((stops - starts).astype(np.float32))[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + stops - (1 << levels)),
    )
