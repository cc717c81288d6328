"""Wu-Manber (1994) multi-pattern search for equal-length patterns in a sequence of integers."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gridharvest.llm.arrays import HASH_MULTIPLIER, expand_segments

BLOCK_SIZE = 3
# Positions per lane. The text is split into lanes so that all their cursors advance in one vectorized operation.
LANE_SIZE = 128


class WuManber:
    """Multi-pattern matcher with shift and hash tables built from a matrix of patterns, one per row."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(BLOCK_SIZE, self.length)
        self._bits = min(len(patterns).bit_length() + 5, 26)
        # Shift table: how far to advance to align a window's last block with its rightmost occurrence in any pattern.
        self._shifts = np.full(
            1 << self._bits,
            self.length - self._block + 1,
            np.min_scalar_type(self.length),
        )
        for stop in range(self._block, self.length + 1):
            self._shifts[self._block_hashes(patterns[:, stop - self._block : stop])] = (
                self.length - stop
            )
        keys = self._bucket_keys(patterns)
        self._by_key = np.argsort(keys)
        self._keys = np.sort(keys)

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and pattern indices of all matches, including overlapping ones."""
        if len(text) < self.length:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        windows = sliding_window_view(text, self.length)
        starts = self.unskipped(windows)
        keys = self._bucket_keys(windows[starts])
        bucket_starts = np.searchsorted(self._keys, keys)
        candidate_indices, offsets = expand_segments(
            np.searchsorted(self._keys, keys, "right") - bucket_starts
        )
        starts = starts[candidate_indices]
        pattern_indices = self._by_key[bucket_starts[candidate_indices] + offsets]
        is_match = (windows[starts] == self.patterns[pattern_indices]).all(axis=1)
        return starts[is_match], pattern_indices[is_match]

    def unskipped(self, windows: np.ndarray) -> np.ndarray:
        """Return the indices of candidate windows: those with a zero shift, whose last block may be a pattern suffix."""
        cursors = np.arange(0, len(windows), LANE_SIZE)
        candidates = []
        lane_ends = np.minimum(cursors + LANE_SIZE, len(windows))
        while len(cursors):
            shifts = self._shifts[self._block_hashes(windows[cursors, -self._block :])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, lane_ends = (
                cursors[cursors < lane_ends],
                lane_ends[cursors < lane_ends],
            )
        return np.concatenate(candidates)

    def _block_hashes(self, blocks: np.ndarray) -> np.ndarray:
        return _hashes(blocks) >> (64 - self._bits)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Pack the last block's hash (the bucket) into the high bits and the prefix hash (the sort key) into the low bits."""
        return (
            self._block_hashes(windows[:, -self._block :]) << 32
            | _hashes(windows[:, : -self._block]) >> 32
        )


def _hashes(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = (hashes + column.astype(np.uint64)) * HASH_MULTIPLIER
    return hashes
