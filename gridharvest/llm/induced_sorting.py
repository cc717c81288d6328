"""Suffix array and longest common prefix (LCP) construction for one shard, by external-memory induced sorting.

This is a batched version of the algorithm of Bingmann, Fischer and Osipov (2013). A suffix is *L-type* if the next
suffix is smaller, and *S-type* otherwise; an *LMS* (leftmost S-type) suffix is an S-type suffix that follows an
L-type one. Given the sorted LMS suffixes, an ascending sweep through a priority queue induces the order of the
L-type suffixes, and a descending sweep induces the order of all suffixes. The LMS suffixes are sorted by recursing
on the lexicographic names of the LMS substrings.

The queues hold suffix tuples: the key is (first symbol, type, rank of the next suffix), and the value is (position,
LCP with the previous suffix). Queue I/O is sequential. The text at each recursion level is a paged array, and a
batch fetches each page at most once. Memory use is therefore bounded regardless of shard size.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, starmap

import numpy as np
import pandas as pd

from gridharvest.llm.arrays import eight_byte_words, expand_segments, run_start_mask
from gridharvest.llm.spill import PagedArray, Pages, SpillQueue

# Positions of consecutive sorted suffixes, and the LCP in bytes of each with the previous one.
SuffixBatch = tuple[np.ndarray, np.ndarray]

_LCP_BITS = 16
# Sentinel for an LCP that has not been computed yet.
UNKNOWN_LCP = (1 << _LCP_BITS) - 1
# Up to this shard size, a symbol and a rank fit into one key at every recursion level.
MAX_BYTES = (1 << 32) - 8
# Sentinel bucket for a predecessor that must not be enqueued.
_NO_POSITION = np.iinfo(np.int64).max


def iter_sorted_suffixes(
    data: np.ndarray | PagedArray, max_lcp: int, pages: Pages
) -> Iterator[SuffixBatch]:
    """Yield all suffixes of a byte array in ascending order, in batches. LCP values are capped at `max_lcp`."""
    if (
        not 0 < max_lcp < min(UNKNOWN_LCP, pages.page_bytes // 2)
        or len(data) > MAX_BYTES
    ):
        raise ValueError(
            f"The limit must be below {UNKNOWN_LCP} and half a page, and a shard may have {MAX_BYTES} bytes."
        )
    if len(data):
        symbols = (
            data[first:stop].astype(np.int16) + 1
            for first, stop in pages.ranges(len(data))
        )
        yield from _RecursionLevel(
            _PagedText(data, max_lcp, pages),
            pages.write(chain(symbols, [[0]]), np.int16),
            256,
        ).suffixes()


class _PagedText:
    """The shard's bytes, used by all recursion levels to compute LCPs. Pages overlap by at least `max_lcp` bytes."""

    def __init__(self, data: np.ndarray | PagedArray, max_lcp: int, pages: Pages):
        self.size = len(data)
        self.limit = max_lcp
        self.pages = pages
        self._overlap = max_lcp + 8
        self._step = pages.page_bytes - self._overlap
        chunks = (
            data[first : first + pages.page_bytes]
            for first in range(0, len(data) + 1, self._step)
        )
        self._bytes = pages.write(
            (np.pad(chunk, (0, self._overlap))[: pages.page_bytes] for chunk in chunks),
            np.uint8,
        )

    def shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp, matching = np.zeros(len(left), np.int64), np.arange(len(left))
        paged_positions = [
            pos + pos // self._step * self._overlap for pos in (left, right)
        ]
        for offset in range(0, self.limit, 8):
            diff = np.bitwise_xor(
                *(
                    self._bytes.take(pos[matching] + offset, eight_byte_words)
                    for pos in paged_positions
                )
            )
            lcp[matching] += np.bitwise_count(~diff & (diff - 1)) >> 3
            if not len(matching := matching[diff == 0]):
                break
        return np.minimum(
            lcp, np.minimum(self.size - np.maximum(left, right), self.limit)
        )


class _RecursionLevel:
    """A string of symbols from 1 to `top`, terminated by a 0 sentinel. Symbol i starts at byte `byte_offsets[i]`."""

    def __init__(
        self,
        text: _PagedText,
        symbols: PagedArray,
        top: int,
        byte_offsets: PagedArray | None = None,
    ):
        self.text = text
        self.pages = text.pages
        self.symbols = symbols
        self.top = top
        self._starts = byte_offsets
        # Length of the run of same-type suffixes just before each position: positive for L-type, negative for S-type.
        self.slopes = self.pages.write(
            self._slopes(), np.min_scalar_type(-len(symbols))
        )

    def start(self, positions: np.ndarray) -> np.ndarray:
        """Return the byte offsets in the shard at which these suffixes start."""
        return positions if self._starts is None else self._starts[positions]

    def suffixes(self) -> Iterator[SuffixBatch]:
        """Return all suffixes except the sentinel, in ascending order."""
        sentinel = np.array([len(self.symbols) - 1]), np.zeros(1, np.int64)
        up_sweep = _Sweep(self, 1, measured=True)
        up_sweep.seed(chain([sentinel], self._sorted_valleys()))
        return self._reversed(self._downward(up_sweep))

    def _slopes(self) -> Iterator[np.ndarray]:
        batches = self.pages.ranges(len(self.symbols) - 1)
        types = self.pages.zeros(len(self.symbols), np.int8)
        for first, stop in reversed(batches):
            signs = np.append(
                -np.sign(np.diff(self.symbols[first : stop + 1])),
                types[stop : stop + 1][0] or 1,
            )
            nonzero = np.flatnonzero(signs)
            types[first:stop] = np.repeat(signs[nonzero], np.diff(nonzero, prepend=-1))[
                :-1
            ]
        yield (run_lengths := np.zeros(1, np.int64))
        for first, stop in batches:
            type_changes = (
                np.diff(types[first:stop], prepend=np.sign(run_lengths[-1])) != 0
            )
            indices = np.arange(stop - first)
            run_starts = np.maximum.accumulate(
                np.where(type_changes, indices, -abs(run_lengths[-1]))
            )
            yield (run_lengths := (indices - run_starts + 1) * types[first:stop])

    def _is_valley(self, positions: np.ndarray) -> np.ndarray:
        return (self.slopes[positions] > 0) & (self.slopes[positions + 1] < 0)

    def _sorted_valleys(self) -> Iterator[SuffixBatch]:
        pages = self.pages
        sentinel = len(self.symbols) - 1
        lms_batches = (
            batch[self._is_valley(batch)]
            for batch in starmap(np.arange, pages.ranges(sentinel))
        )
        lms = pages.write(chain(lms_batches, [[sentinel]]), np.int64)
        # Seeds sorted by their first symbol alone induce the order of the LMS substrings that end at them.
        up_sweep = _Sweep(self, 1, measured=False)
        representatives = pages.zeros(len(lms) - 1, np.int32)
        for first, stop in pages.ranges(len(representatives)):
            distinct, batch_representatives = self._distinct_stretches(
                lms[first : stop + 1]
            )
            representatives[first:stop], seeds = (
                first + batch_representatives,
                lms[first + distinct + 1],
            )
            up_sweep.seed(
                [(seeds[np.argsort(self.symbols[seeds], kind="stable")], UNKNOWN_LCP)]
            )
        sorted_lms = pages.write(
            (batch[self._is_valley(batch)] for batch, _ in self._downward(up_sweep)),
            np.int64,
        )
        sorted_lms = pages.write(
            (
                sorted_lms[first:stop][::-1]
                for first, stop in pages.ranges(len(sorted_lms))[::-1]
            ),
            np.int64,
        )
        names, max_name = self._names(lms, sorted_lms)
        for first, stop in pages.ranges(len(representatives)):
            names[first:stop] = names[representatives[first:stop]]
        if max_name == len(representatives):
            return (
                (sorted_lms[first:stop], UNKNOWN_LCP)
                for first, stop in pages.ranges(len(sorted_lms))
            )
        byte_offsets = pages.write(
            (self.start(lms[first:stop]) for first, stop in pages.ranges(len(lms))),
            np.int64,
        )
        return (
            (lms[indices], lcp)
            for indices, lcp in _RecursionLevel(
                self.text, names, max_name, byte_offsets
            ).suffixes()
        )

    def _distinct_stretches(self, lms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate a batch of LMS substrings. Return the indices to sort, and each substring's representative.

        Only substrings whose symbols can be packed into one integer are deduplicated here.
        """
        lengths = np.diff(lms)
        symbol_bits = (self.top + 1).bit_length()
        keys = np.zeros(len(lengths), np.int64)
        for offset in range(63 // symbol_bits):
            keys = keys << symbol_bits | (
                self.symbols[np.minimum(lms[:-1] + offset, lms[-1])] + 1
            ) * (offset <= lengths)
        codes, keys = pd.factorize(
            np.where(lengths < 63 // symbol_bits, keys, -lms[1:])
        )
        distinct = np.empty(len(keys), np.int64)
        distinct[codes] = np.arange(len(lengths))
        return distinct, distinct[codes]

    def _names(self, lms: PagedArray, sorted_lms: PagedArray) -> tuple[PagedArray, int]:
        """Assign lexicographic names (dense ranks) to the LMS substrings. Return the names and the largest name."""
        names = self.pages.zeros(len(lms), np.int32)
        max_name = 0
        index_by_position = self.pages.zeros(len(self.symbols), np.int32)
        for first, stop in self.pages.ranges(len(lms)):
            index_by_position[lms[first:stop]] = np.arange(first, stop)
        for first, stop in self.pages.ranges(len(sorted_lms)):
            positions = sorted_lms[max(first - 1, 0) : stop]
            indices = index_by_position[positions]
            lengths = lms[indices + 1] - positions
            equals_previous = np.append(False, lengths[1:] == lengths[:-1])
            pending = np.flatnonzero(equals_previous)
            offset = 0
            while len(pending):
                equal = (
                    self.symbols[positions[pending] + offset]
                    == self.symbols[positions[pending - 1] + offset]
                )
                equals_previous[pending] = equal
                pending = pending[equal & (lengths[pending] > offset)]
                offset = offset + 1
            names[indices] = max(max_name - 1, 0) + np.cumsum(~equals_previous)
            max_name = int(names[indices[-1:]][0])
        return names, max_name

    def _downward(self, up_sweep: "_Sweep") -> Iterator[SuffixBatch]:
        """Return all suffixes in descending order, induced from the L-type suffixes of the ascending sweep."""
        down_sweep = _Sweep(self, -1, up_sweep.measured)
        down_sweep.seed(self._reversed(_drop_seeds(up_sweep.run())))
        return ((positions, lcp) for positions, lcp, _ in down_sweep.run())

    def _reversed(self, batches: Iterable[SuffixBatch]) -> Iterator[SuffixBatch]:
        values = self.pages.write(
            chain((_pack(*batch) for batch in batches), [[0]]), np.int64
        )
        for first, stop in reversed(self.pages.ranges(len(values) - 1)):
            reversed_values = values[first : stop + 1][::-1]
            yield reversed_values[1:] >> _LCP_BITS, reversed_values[:-1] & UNKNOWN_LCP


class _Sweep:
    """One ascending (1) or descending (-1) induction pass over sorted seeds. Each suffix enqueues its predecessor.

    A suffix's predecessor starts one position earlier. Each symbol has two buckets: an even one for its induced
    suffixes and an odd one for its seeds.
    """

    def __init__(self, level: _RecursionLevel, direction: int, measured: bool):
        self.measured = measured
        self._level = level
        self._direction = direction
        self._queue = SpillQueue(level.pages)
        self._batch = level.pages.batch
        self._rank_bits = len(level.symbols).bit_length()
        self._seeded = self._ranked = 0
        self._last = len(level.symbols) - 1

    def seed(self, batches: Iterable[SuffixBatch]) -> None:
        """Enqueue seed suffixes, which must already be in sweep order."""

        def build_records(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
            ranks = self._seeded + np.arange(len(positions))
            self._seeded += len(positions)
            return np.column_stack(
                [
                    (self._bucket(positions) + 1) << self._rank_bits | ranks,
                    _pack(positions, lcp),
                ]
            )

        self._queue.push(build_records(*batch) for batch in batches)

    def run(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield seeds and induced suffixes in sweep order, as batches of (positions, LCPs, seed mask)."""
        limit = self._batch
        while self._queue:
            records, pred_buckets, pred_counts = self._pop(limit)
            limit = min(2 * limit, 4 * len(records), self._batch)
            values, is_seed, pred_buckets = self._with_predecessors(
                records, pred_buckets, pred_counts
            )
            positions = values >> _LCP_BITS
            lcp = values.astype(np.uint16)
            if self.measured:
                self._measure_new_neighbours(positions, lcp, is_seed)
            self._queue_predecessors(positions, lcp, pred_buckets)
            yield positions, lcp, is_seed

    def _bucket(self, positions: np.ndarray) -> np.ndarray:
        symbols = self._level.symbols.take(positions).astype(np.int64)
        return 2 * (symbols if self._direction > 0 else self._level.top - symbols)

    def _next_bucket(self) -> int:
        return self._queue.least() >> self._rank_bits

    def _onward(self, positions: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Return each predecessor's bucket, or `_NO_POSITION` if there is no predecessor or the sweep has passed it."""
        pred_buckets = self._bucket(np.maximum(positions - 1, 0))
        return np.maximum(
            pred_buckets, ((pred_buckets < buckets) | (positions == 0)) * _NO_POSITION
        )

    def _pop(self, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pop the next tuples, with their predecessor buckets and how many predecessors may precede the queue head."""
        records = self._queue.pop(limit)
        while True:
            positions = records[:, 1] >> _LCP_BITS
            pred_counts = np.zeros(len(records), np.int64)
            pred_buckets = self._onward(positions, records[:, 0] >> self._rank_bits)
            before_head = np.flatnonzero(pred_buckets < self._next_bucket())
            pred_counts[before_head] = np.abs(
                self._level.slopes[positions[before_head]]
            )
            if pred_counts.sum() <= 2 * self._batch or len(records) == 1:
                return records, pred_buckets, np.minimum(pred_counts, 2 * self._batch)
            records, rest = np.array_split(records, 2)
            self._queue.push([rest])

    def _with_predecessors(
        self, records: np.ndarray, pred_buckets: np.ndarray, pred_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Merge into the batch the predecessors that would be popped as soon as they were enqueued.

        Returns the packed values, the seed mask, and the buckets of the predecessors that still need to be enqueued.
        """
        buckets = records[:, 0] >> self._rank_bits
        values = records[:, 1]
        to_expand = np.flatnonzero(pred_counts > 0)
        segment_ids, offsets = expand_segments(pred_counts[to_expand])
        positions = (values[to_expand] >> _LCP_BITS)[segment_ids] - offsets - 1
        new_buckets = self._bucket(positions)
        before_head = np.flatnonzero(new_buckets < self._next_bucket())
        positions = positions[before_head]
        new_buckets = new_buckets[before_head]
        successors = np.where(
            offsets[before_head] == 0,
            to_expand[segment_ids[before_head]],
            len(records) + np.arange(len(before_head)) - 1,
        )
        buckets = np.append(buckets, new_buckets)
        pred_buckets = np.append(pred_buckets, self._onward(positions, new_buckets))
        pred_buckets[successors] = _NO_POSITION
        order = _order_by_successors(buckets, successors)
        return (
            np.concatenate([values, _pack(positions, UNKNOWN_LCP)])[order],
            buckets[order] & 1 == 1,
            pred_buckets[order],
        )

    def _measure_new_neighbours(
        self, positions: np.ndarray, lcp: np.ndarray, is_seed: np.ndarray
    ) -> None:
        level = self._level
        pending = np.flatnonzero((lcp == UNKNOWN_LCP) | run_start_mask(is_seed))
        neighbours = np.where(pending > 0, positions[pending - 1], self._last)
        lcp[pending] = level.text.shared(
            level.start(positions[pending]), level.start(neighbours)
        )
        self._last = positions[-1]

    def _queue_predecessors(
        self, positions: np.ndarray, lcp: np.ndarray, pred_values: np.ndarray
    ) -> None:
        # `pred_values` holds the predecessors' buckets on entry, and is reused below for their successors' LCPs.
        level = self._level
        indices = np.flatnonzero(pred_values < _NO_POSITION)
        keys = np.sort(pred_values[indices] << self._rank_bits | indices)
        indices = keys & ((1 << self._rank_bits) - 1)
        induced = positions[indices] - 1
        induced_lcp = np.full(len(keys), UNKNOWN_LCP)
        if self.measured:
            # Neighbours in a bucket have the same first symbol, so their LCP is its width plus their successors' LCP.
            non_first = np.flatnonzero(~run_start_mask(keys >> self._rank_bits))
            width = level.start(induced[non_first] + 1) - level.start(
                induced[non_first]
            )
            pred_values = _range_minima(
                lcp, indices[non_first - 1] + 1, indices[non_first] + 1
            )
            induced_lcp[non_first] = np.minimum(width + pred_values, level.text.limit)
        self._queue.push(
            [np.column_stack([keys + self._ranked, _pack(induced, induced_lcp)])]
        )
        self._ranked += len(positions)


def _pack(positions: np.ndarray, lcp: np.ndarray | int) -> np.ndarray:
    return positions << _LCP_BITS | lcp


def _drop_seeds(
    batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> Iterator[SuffixBatch]:
    """Filter out the seeds. The LCP of two newly adjacent suffixes is the minimum over the range between them."""
    carry_lcp = UNKNOWN_LCP
    for positions, lcp, is_seed in batches:
        non_seeds = np.flatnonzero(~is_seed)
        min_lcp = np.minimum.reduceat(
            np.append(lcp, np.uint16(UNKNOWN_LCP)), np.append(0, non_seeds + 1)
        )
        min_lcp[0] = min(min_lcp[0], carry_lcp)
        carry_lcp = min_lcp[-1]
        yield positions[non_seeds], min_lcp[:-1]


def _order_by_successors(buckets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Argsort suffixes by bucket. The trailing ones have a successor in the batch, used to break ties by prefix doubling."""
    size = len(buckets)
    n_presorted = len(buckets) - len(successors)
    order = np.argsort(buckets, kind="stable")
    ranks = np.empty(size, np.int64)
    jump = np.concatenate([np.arange(n_presorted), successors])
    ranks[order] = np.arange(size)
    slots = np.flatnonzero(order >= n_presorted)
    tied = order[slots]
    keys = buckets[tied]
    while len(tied):
        is_run_start = run_start_mask(keys)
        order[slots], ranks[tied] = tied, np.maximum.accumulate(slots * is_run_start)
        still_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied, slots = tied[still_tied], slots[still_tied]
        keys = ranks[tied] * size + ranks[jump[tied]]
        jump[tied] = jump[jump[tied]]
        key_order = np.argsort(keys)
        tied, keys = tied[key_order], keys[key_order]
    return order


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    powers = np.frexp((stops - starts).astype(float))[1].astype(np.int64) - 1
    sparse_table = np.empty((powers.max(initial=0) + 1, len(values)), values.dtype)
    sparse_table[0] = values
    for power in range(1, len(sparse_table)):
        half = 1 << (power - 1)
        np.minimum(
            sparse_table[power - 1, :-half],
            sparse_table[power - 1, half:],
            out=sparse_table[power, :-half],
        )
    row_offsets = powers * len(values)
    return np.minimum(
        sparse_table.take(row_offsets + starts),
        sparse_table.take(row_offsets + stops - (1 << powers)),
    )
