"""Hashed subword features: character n-grams within a lowercased word, with word boundaries counted as characters."""

import sys
import unicodedata
from codecs import iterdecode
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

from gridharvest.llm.arrays import (
    HASH_MULTIPLIER,
    flatten_binary_array,
    sizes_to_offsets,
    run_start_mask,
)

CHUNK_CHARACTERS = 1 << 14

_EDGE, _NOT_LOOKED_UP = 1, 0


def hash_subwords(
    texts: pa.Array, max_length: int, bits: int, chunk_size: int = CHUNK_CHARACTERS
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash all subwords of up to `max_length` characters in a binary array into 2^`bits` buckets, in text order.

    Yields one tuple per chunk: the indices of the texts with subwords in the chunk, each text's offset into the
    buckets, and the buckets. A text may span several chunks, and no subwords are lost at chunk boundaries.
    """
    carryover = np.full(max_length, _EDGE, np.uint64)
    for text_indices, fragments in _iter_chunks(texts, chunk_size):
        symbols = np.concatenate([carryover, _to_symbols("".join(fragments))])
        carryover = symbols[-max_length:]
        in_word = symbols != _EDGE
        size = len(symbols) - max_length
        buckets = np.empty((size, max_length), np.int32)
        valid = np.empty((size, max_length), bool)
        hashes = np.zeros(size, np.uint64)
        same_word = np.ones(size, bool)
        has_letter = np.zeros(size, bool)
        for lag in range(max_length):
            shifted = slice(max_length - lag, max_length - lag + size)
            hashes = (
                (hashes >> np.uint64(29)) ^ hashes ^ symbols[shifted]
            ) * HASH_MULTIPLIER
            has_letter |= in_word[shifted]
            buckets[:, lag], valid[:, lag] = (
                hashes >> np.uint64(64 - bits),
                same_word & has_letter,
            )
            if lag:
                same_word &= in_word[shifted]
        run_starts = np.flatnonzero(run_start_mask(text_indices))
        counts = np.add.reduceat(
            valid.ravel(),
            max_length * sizes_to_offsets([*map(len, fragments)])[run_starts],
            dtype=np.int64,
        )
        if counts.any():
            yield text_indices[run_starts][counts > 0], sizes_to_offsets(
                counts[counts > 0]
            ), buckets[valid]


def _iter_chunks(
    texts: pa.Array, chunk_size: int
) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Yield chunks of text indices and non-empty decoded fragments, with a space appended to each text."""
    data, offsets = flatten_binary_array(texts)
    text_indices, fragments, size = [], [], 0
    for text_index, (start, stop) in enumerate(pairwise(offsets.tolist())):
        byte_chunks = (
            data[pos : min(pos + chunk_size, stop)].tobytes()
            for pos in range(start, stop, chunk_size)
        )
        for fragment in iterdecode(chain(byte_chunks, [b" "]), "utf-8", "replace"):
            text_indices.append(text_index)
            fragments.append(fragment)
            if (size := size + len(fragment)) >= chunk_size:
                yield np.array(text_indices), fragments
                text_indices, fragments, size = [], [], 0
    if fragments:
        yield np.array(text_indices), fragments


def _to_symbols(text: str) -> np.ndarray:
    """Map letters and combining marks to lowercase code points, and every other character to `_EDGE`."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    table = _symbol_table()
    for code_point in np.unique(
        code_points[table.take(code_points) == _NOT_LOOKED_UP]
    ).tolist():
        character = chr(code_point)
        table[code_point] = (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LM"
            else _EDGE
        )
    return table.take(code_points)


@cache
def _symbol_table() -> np.ndarray:
    return np.full(sys.maxunicode + 1, _NOT_LOOKED_UP, np.uint32)
