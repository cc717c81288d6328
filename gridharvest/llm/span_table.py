"""A hash set of the words in a buffer. Matches are verified byte by byte, so collisions cause no false positives."""

from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

from gridharvest.llm.arrays import HASH_MULTIPLIER, eight_byte_words

# The buffer is read eight bytes at a time, so it needs this many bytes of padding after the last word.
PADDING = 8
# Longer words are rare, and are hashed and compared one at a time.
SHORT_WORD_BYTES = 64

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_HASH, _OWNER, _SIZE, _START = range(4)
_EMPTY_SLOT = -1


class SpanHashTable:
    """An open-addressing hash table with vectorised linear probing.

    A span consists of the id of its text and its byte range in the buffer. Words are never copied, so the table uses
    at most 100 bytes per distinct word.
    """

    def __init__(self, buffer: np.ndarray):
        self._buffer = buffer
        self._eights = eight_byte_words(buffer)
        self._spans = np.zeros((4, 0), np.int64)
        self._size = 0
        self._slots = np.full(1, _EMPTY_SLOT, np.int32)

    def insert(
        self, text_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Insert non-empty spans and return a mask of those new to their text. Duplicates count as new only once."""
        self._make_room(len(starts))
        start, stop = self._size, self._size + len(starts)
        self._spans[:, start:stop] = (
            self._hashes(text_ids, starts, sizes),
            text_ids,
            sizes,
            starts,
        )
        assigned_slots = self._probe(np.arange(start, stop))
        is_new = assigned_slots != _EMPTY_SLOT
        self._size += np.count_nonzero(is_new)
        self._spans[:, start : self._size] = self._spans[:, start:stop].compress(
            is_new, axis=1
        )
        self._slots[assigned_slots[is_new]] = np.arange(start, self._size)
        return is_new

    def _make_room(self, n_new: int) -> None:
        """Grow and rehash if needed so that the load factor stays at most 0.5 after `n_new` insertions."""
        if self._size + n_new > self._spans.shape[1]:
            capacity = 1 << int(self._size + n_new - 1).bit_length()
            self._spans = np.pad(
                self._spans[:, : self._size],
                ((0, 0), (0, capacity - self._size)),
                "empty",
            )
            self._slots = np.full(2 * capacity, _EMPTY_SLOT, np.int32)
            for entries in np.array_split(
                np.arange(self._size), self._size // (1 << 16) + 1
            ):
                self._probe(entries)

    def _probe(self, entries: np.ndarray) -> np.ndarray:
        """Assign each entry a slot and return it, or `_EMPTY_SLOT` if an equal entry is found first."""
        slot_mask = len(self._slots) - 1
        assigned_slots = np.full(len(entries), _EMPTY_SLOT)
        pending = np.arange(len(entries))
        slots = self._spans[_HASH, entries] & slot_mask
        while len(pending):
            is_empty = self._slots[slots] == _EMPTY_SLOT
            self._slots[slots[is_empty]] = entries[is_empty]
            occupants = self._slots[slots]
            assigned_slots[pending[occupants == entries]] = slots[occupants == entries]
            collisions = np.flatnonzero(occupants != entries)
            unresolved = collisions[
                ~self._equal(entries[collisions], occupants[collisions])
            ]
            pending = pending[unresolved]
            entries = entries[unresolved]
            slots = (slots[unresolved] + 1) & slot_mask
        return assigned_slots

    def _equal(self, left_entries: np.ndarray, right_entries: np.ndarray) -> np.ndarray:
        left = self._spans.take(left_entries, axis=1)
        right = self._spans.take(right_entries, axis=1)
        equal = (left[:_START] == right[:_START]).all(axis=0)
        sizes = left[_SIZE]
        for offset, active in self._steps(sizes, equal):
            difference = (
                self._eights[left[_START, active] + offset]
                ^ self._eights[right[_START, active] + offset]
            )
            equal[active] &= (
                difference & _LOW_BYTE_MASKS.take(sizes[active] - offset, mode="clip")
            ) == 0
        for i in np.flatnonzero(equal & (sizes > SHORT_WORD_BYTES)):
            equal[i] = np.array_equal(
                self._word(left[_START, i], sizes[i]),
                self._word(right[_START, i], sizes[i]),
            )
        return equal

    def _hashes(
        self, text_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        hashes = _mix_hash((text_ids << 32 | sizes).view(np.uint64))
        for offset, active in self._steps(sizes, True):
            chunks = self._eights[starts[active] + offset] & _LOW_BYTE_MASKS.take(
                sizes[active] - offset, mode="clip"
            )
            hashes[active] = _mix_hash(hashes[active] ^ chunks)
        for i in np.flatnonzero(sizes > SHORT_WORD_BYTES):
            hashes[i] ^= np.uint64(xxh3_64_intdigest(self._word(starts[i], sizes[i])))
        return _mix_hash(hashes).view(np.int64)

    def _word(self, start: int, size: int) -> np.ndarray:
        return self._buffer[start : start + size]

    @staticmethod
    def _steps(
        sizes: np.ndarray, mask: np.ndarray | bool
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each 8-byte offset with the indices of the short words selected by `mask` that extend past it."""
        offset = 0
        active = np.flatnonzero(mask & (sizes <= SHORT_WORD_BYTES))
        while len(active):
            yield offset, active
            offset += 8
            active = active[sizes[active] > offset]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    product = values * HASH_MULTIPLIER
    return product ^ (product >> np.uint64(32))
