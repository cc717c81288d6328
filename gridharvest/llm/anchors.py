"""Compute anchors: fingerprints shared by identical byte windows, and usually by adjacent windows too.

A window's anchor is the minimum fingerprint of its k-grams (winnowing; Schleimer, Wilkerson and Aiken, 2003).
Anchors only determine which windows are sorted together, so a hash collision adds work but doesn't affect results.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from gridharvest.llm.arrays import (
    HASH_MULTIPLIER,
    eight_byte_words,
    expand_segments,
    flatten_binary_array,
    run_start_mask,
    iter_slices,
)


class AnchorRuns(NamedTuple):
    """Ordered runs of consecutive windows that share an anchor.

    Each run has a text index, a start offset, a window count, an anchor and the minimum fingerprint in its windows
    (`least`). `counts` is 2 if the anchor repeats within the run, meaning it may contain duplicate windows, and 1 otherwise.
    """

    texts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    least: np.ndarray
    counts: np.ndarray


def compute_anchor_runs(
    texts: pa.Array, length: int, frequent_anchors: pd.Index
) -> AnchorRuns:
    """Return anchor runs covering every `length`-byte window of a non-empty binary array.

    A window whose anchor is in `frequent_anchors` uses the fingerprint of the whole window instead. This avoids
    skew by separating the many distinct windows that contain a common phrase.
    """
    return AnchorRuns(
        *map(np.concatenate, zip(*_iter_runs_by_slice(texts, length, frequent_anchors)))
    )


def _iter_runs_by_slice(
    texts: pa.Array, length: int, frequent_anchors: pd.Index
) -> Iterator[AnchorRuns]:
    kgram_length = min(32, (length + 2) // 3)
    for text_slice in iter_slices(texts):
        data, offsets = flatten_binary_array(texts[text_slice])
        padded = np.concatenate([data, np.zeros(length + 7, np.uint8)])
        # K-gram anchors are even and whole-window fingerprints are odd, so the two can never collide.
        fingerprints = _window_fingerprints(padded, kgram_length) & ~1
        min_hashes = _rolling_reduce(
            fingerprints, 1, length - kgram_length + 1, np.minimum
        )[: len(data) + 1]
        stops = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        is_run_start = run_start_mask(min_hashes)
        is_run_start[offsets] = is_run_start[stops] = True
        boundaries = np.flatnonzero(is_run_start)
        text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < stops[text_indices]
        # An anchor repeats within a run if it is also the last k-gram of any window after the first.
        repeat_positions = np.flatnonzero(
            (fingerprints[length - kgram_length :][: len(min_hashes)] == min_hashes)
            & ~is_run_start
        )
        counts = np.ones(len(in_bounds), np.int64)
        counts[np.searchsorted(boundaries, repeat_positions) - 1] = 2
        text_indices = text_indices[in_bounds]
        starts = boundaries[:-1][in_bounds]
        sizes = np.diff(boundaries)[in_bounds]
        counts = counts[in_bounds]
        anchors = min_hashes[starts]
        if (is_frequent := frequent_anchors.get_indexer(anchors) >= 0).any():
            run_indices, run_offsets = expand_segments(np.where(is_frequent, sizes, 1))
            text_indices = text_indices[run_indices]
            starts = starts[run_indices] + run_offsets
            sizes = np.where(is_frequent, 1, sizes)[run_indices]
            anchors = np.where(
                is_frequent[run_indices],
                _window_fingerprints(padded, length)[starts] | 1,
                anchors[run_indices],
            )
            counts = np.where(is_frequent, 1, counts)[run_indices]
        yield AnchorRuns(
            text_indices + text_slice.start,
            starts - offsets[text_indices],
            sizes,
            anchors,
            min_hashes[starts],
            counts,
        )


def _window_fingerprints(data: np.ndarray, length: int) -> np.ndarray:
    hashes = (eight_byte_words(data) << 8 * max(8 - length, 0)) * HASH_MULTIPLIER
    hashes ^= hashes >> 32
    return _rolling_reduce(
        hashes,
        min(length, 8),
        length,
        lambda left, right: (left * HASH_MULTIPLIER ^ right) * HASH_MULTIPLIER,
    ).view(np.int64)


def _rolling_reduce(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `target_width` positions by repeated doubling."""
    while step := min(width, target_width - width):
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
