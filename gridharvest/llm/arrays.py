"""NumPy and Arrow helpers for code that runs inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd number with well-mixed bits (2^64 divided by the golden ratio), for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Arrays with one element per byte of this much text still fit in a core's cache.
SLICE_BYTES = 1 << 16
# A task adds up counts until it holds about this many distinct values.
COUNT_BUFFER_ROWS = 1 << 19
LOWERCASE_TABLE = bytes(range(256)).lower()


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Where each of some consecutive stretches begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For all elements of stretches with these sizes: the number of their stretch, and their place in it."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) - sizes_to_offsets(sizes)[owners]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first of a run of equal ones."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    return opens


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. For integers, sorting is several times as fast as hashing."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def eight_byte_words(data: np.ndarray) -> np.ndarray:
    """A view of the eight bytes at each position but the last seven, as little-endian numbers."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array end to end, and the offsets of its values among them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """The reverse of `flat_bytes`, without a copy."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def iter_slices(
    texts: pa.Array, size: int = SLICE_BYTES, max_texts: int = 1 << 20
) -> Iterator[slice]:
    """Cut a binary array into runs of at most `max_texts` whole texts, with about `size` bytes each."""
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    cuts = np.flatnonzero(
        run_start_mask(starts // size) | (np.arange(len(texts)) % max_texts == 0)
    ).tolist()
    return (slice(first, stop) for first, stop in pairwise([*cuts, len(texts)]))


def split_words(
    texts: pa.Array, translation: bytes = LOWERCASE_TABLE
) -> tuple[pa.Array, np.ndarray]:
    """Translate each byte and split at ASCII white space: all words end to end, and each text's offset among them."""
    data, offsets = flatten_binary_array(texts)
    lists = pc.ascii_split_whitespace(
        to_binary_array(data.tobytes().translate(translation), offsets).view(
            "large_string"
        )
    )
    words = lists.flatten().cast(pa.binary())
    filled = pc.binary_length(words).to_numpy() > 0
    return words.filter(filled), sizes_to_offsets(filled)[lists.offsets.to_numpy()]


def aggregate_counts(
    counted: Iterable[Sequence], name: str
) -> Iterator[pa.RecordBatch]:
    """Add up arrays of values and their counts in bounded memory, as columns `name` and `count`.

    A value may come in several batches.
    """
    held: list[pa.Table] = []

    def total() -> pa.Table:
        sums = (
            pa.concat_tables(held)
            .group_by(name, use_threads=False)
            .aggregate([("count", "sum")])
        )
        return pa.table([sums[name], sums["count_sum"]], [name, "count"])

    for values, counts in counted:
        held.append(pa.table([values, counts], [name, "count"]))
        if sum(map(len, held[1:])) > COUNT_BUFFER_ROWS:
            held = [total()]
            if len(held[0]) > COUNT_BUFFER_ROWS:
                yield from held.pop().to_batches()
    if held:
        yield from total().to_batches()
