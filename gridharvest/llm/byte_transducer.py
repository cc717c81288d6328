"""A table-driven transducer that counts words, uppercase letters, code points and symbols in one pass over UTF-8.

The input is the concatenated bytes of many texts, each terminated by `END_SYMBOL`. The state depends only on the last
three inputs, so the stream can be split into parallel lanes that each start with three warm-up inputs. A single
vectorized table lookup then advances all lanes by one step.
"""

from collections.abc import Iterator
from string import ascii_uppercase, whitespace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from gridharvest.llm.arrays import flatten_binary_array, iter_slices
from gridharvest.llm.span_table import PADDING, SpanHashTable

COUNT_COLUMNS = [
    "n_words",
    "n_distinct_words",
    "n_capitals",
    "n_code_points",
    "n_symbols",
]
CHUNK_BYTES = 1 << 18
END_SYMBOL = 256

# States: between words (GAP), in a word after a complete character (WORD), or inside a multi-byte character (the rest).
GAP, WORD, NEED_1, NEED_2, NEED_3, AFTER_E0, AFTER_ED, AFTER_F0, AFTER_F4 = STATES = (
    range(9)
)
# Well-formed UTF-8: the next state for each lead byte, and the valid continuation bytes for each state.
_LEAD_BYTE_STATES = {
    **dict.fromkeys(range(0xC2, 0xE0), NEED_1),
    **dict.fromkeys(range(0xE1, 0xF0), NEED_2),
    **dict.fromkeys(range(0xF1, 0xF4), NEED_3),
    **{0xE0: AFTER_E0, 0xED: AFTER_ED, 0xF0: AFTER_F0, 0xF4: AFTER_F4},
}
_CONTINUATION_TRANSITIONS = {
    NEED_1: (slice(0x80, 0xC0), WORD),
    NEED_2: (slice(0x80, 0xC0), NEED_1),
    NEED_3: (slice(0x80, 0xC0), NEED_2),
    AFTER_E0: (slice(0xA0, 0xC0), NEED_1),
    AFTER_ED: (slice(0x80, 0xA0), NEED_1),
    AFTER_F0: (slice(0x90, 0xC0), NEED_2),
    AFTER_F4: (slice(0x80, 0x90), NEED_2),
}
# Bit flags that a transition can emit.
OPENS_WORD, CLOSES_WORD, CAPITAL, CODE_POINT, SYMBOL = (1 << bit for bit in range(5))

_ALPHABET_SIZE = END_SYMBOL + 1
_LANE, _RUN_UP = 32, 3


class ByteTransducer:
    """Computes `COUNT_COLUMNS` per text. Words are split on ASCII whitespace, capitals are A-Z, `symbols` are ASCII.

    A malformed sequence counts as one code point, matching the replacement character a decoder would substitute.
    """

    def __init__(self, symbols: str, chunk_bytes: int = CHUNK_BYTES):
        if not symbols.isascii():
            raise ValueError(f"Symbols must be ASCII characters: {symbols}")
        self._stretch_bytes = chunk_bytes
        is_delimiter = np.isin(
            np.arange(_ALPHABET_SIZE), [*whitespace.encode(), END_SYMBOL]
        )
        next_states = np.tile(np.where(is_delimiter, GAP, WORD), (len(STATES), 1))
        next_states[:, list(_LEAD_BYTE_STATES)] = list(_LEAD_BYTE_STATES.values())
        emitted = np.zeros(next_states.shape, np.uint8)
        emitted[:, :END_SYMBOL] |= CODE_POINT
        emitted[:, list(ascii_uppercase.encode())] |= CAPITAL
        emitted[:, list(symbols.encode())] |= SYMBOL
        emitted[GAP, ~is_delimiter] |= OPENS_WORD
        emitted[WORD:, is_delimiter] |= CLOSES_WORD
        for state, (byte_range, next_state) in _CONTINUATION_TRANSITIONS.items():
            next_states[state, byte_range], emitted[state, byte_range] = next_state, 0
        # States are stored as row offsets into the flattened table, so state + input is the transition index.
        self._following = (next_states * _ALPHABET_SIZE).astype(np.uint16).ravel()
        self._emitted = emitted.ravel()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return one row of `COUNT_COLUMNS` per text. `texts` must be a binary array without nulls."""
        counts = np.zeros((len(texts), len(COUNT_COLUMNS)), np.int64)
        for batch_slice in iter_slices(texts, self._stretch_bytes):
            counts[batch_slice] = sum(self._count_stretches(texts[batch_slice]))
        return counts

    def _count_stretches(self, texts: pa.Array) -> Iterator[np.ndarray]:
        data, offsets = flatten_binary_array(texts)
        stream = np.insert(data, np.append(offsets[1:], [len(data)] * PADDING), 0)
        stream_offsets = offsets + np.arange(len(offsets))
        text_ends = stream_offsets[1:] - 1
        seen_words = SpanHashTable(stream)
        pending_starts = np.zeros(0, np.int64)
        warmup = np.full(_RUN_UP, END_SYMBOL, np.uint16)
        for chunk_start in range(0, stream_offsets[-1], self._stretch_bytes):
            chunk_stop = min(chunk_start + self._stretch_bytes, stream_offsets[-1])
            inputs = np.concatenate([warmup, stream[chunk_start:chunk_stop]])
            inputs[
                text_ends[(text_ends >= chunk_start) & (text_ends < chunk_stop)]
                - chunk_start
                + _RUN_UP
            ] = END_SYMBOL
            emitted, warmup = self._run(inputs), inputs[-_RUN_UP:]

            starts, stops = (
                chunk_start + np.flatnonzero((emitted & flag) > 0)
                for flag in (OPENS_WORD, CLOSES_WORD)
            )
            starts, pending_starts = np.split(
                np.concatenate([pending_starts, starts]), [len(stops)]
            )
            n_words = np.diff(np.searchsorted(stops, stream_offsets))
            text_idx = np.repeat(np.arange(len(texts)), n_words)
            n_new_words = np.bincount(
                text_idx[seen_words.insert(text_idx, starts, stops - starts)],
                minlength=len(texts),
            )

            local_offsets = (
                np.clip(stream_offsets, chunk_start, chunk_stop) - chunk_start
            )
            texts_in_chunk = np.flatnonzero(np.diff(local_offsets))
            char_counts = np.zeros((3, len(texts)), np.int64)
            for row, flag in zip(char_counts, (CAPITAL, CODE_POINT, SYMBOL)):
                row[texts_in_chunk] = np.add.reduceat(
                    (emitted & flag) > 0, local_offsets[texts_in_chunk], dtype=np.int64
                )
            yield np.column_stack([n_words, n_new_words, *char_counts])

    def _run(self, inputs: np.ndarray) -> np.ndarray:
        """Return the flags emitted for each input, excluding the first `_RUN_UP` warm-up inputs."""
        size = len(inputs) - _RUN_UP
        lanes = sliding_window_view(
            np.pad(inputs, (0, -size % _LANE)), _RUN_UP + _LANE
        )[::_LANE]
        transitions = lanes.T.copy()
        for previous, current in zip(transitions, transitions[1:]):
            current += self._following.take(previous)
        return self._emitted.take(transitions[_RUN_UP:]).T.ravel()[:size]
