"""Arrays and a priority queue that spill to a shared folder, for tasks whose data may not fit in memory.

Both are backed by pages. Each spill file holds one page and is written once and read whole, so any file system works.
"""

import uuid
from bisect import bisect_right
from collections import OrderedDict, deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count, pairwise

import numpy as np
from numpy.typing import DTypeLike
from pyarrow.fs import FileSystem

from gridharvest.llm.arrays import run_start_mask

# A queue merges this many of its shortest runs once it has twice as many.
FAN_IN = 16


@dataclass(frozen=True)
class SpillConfig:
    """A task's spill `folder`, `batch` size (in elements) and `memory` budget (in bytes).

    `folder` is a URI or path that PyArrow can open from every executor. Pages being read or written use up to another
    `memory` bytes, and a batch uses about 1 kB per element.
    """

    folder: str
    batch: int = 1 << 15
    memory: int = 32 << 20


class Pages:
    """A per-task LRU page cache that spills evicted pages to files. Exiting the `with` block deletes the files."""

    def __init__(self, spill: SpillConfig):
        self.batch = spill.batch
        self.page_bytes = 1 << (spill.memory // 4).bit_length() - 1
        self.bytes_spilled = 0
        self._spill = spill
        self._name = uuid.uuid4().hex
        self._numbers = count()
        self._held: OrderedDict[int, np.ndarray] = OrderedDict()
        self._held_bytes = 0
        self._files: dict[int, tuple[str, np.dtype, tuple]] = {}

    def __enter__(self) -> "Pages":
        return self

    def __exit__(self, *_) -> None:
        for number in [*self._held, *self._files]:
            self.free(number)

    def write(self, chunks: Iterable[np.ndarray], dtype: DTypeLike) -> "PagedArray":
        """Concatenate the chunks into a paged array."""
        return PagedArray(self, chunks, np.dtype(dtype))

    def zeros(self, size: int, dtype: DTypeLike) -> "PagedArray":
        """Create a paged array of zeros."""
        return self.write(
            (np.zeros(stop - start, dtype) for start, stop in self.ranges(size)), dtype
        )

    def ranges(self, size: int) -> list[tuple[int, int]]:
        """Return the half-open `(start, stop)` range of each batch in an array of `size` elements."""
        return [
            (start, min(start + self.batch, size))
            for start in range(0, size, self.batch)
        ]

    def add(self, page: np.ndarray) -> int:
        """Store a page and return its page number."""
        self._hold(number := next(self._numbers), page)
        return number

    def get(self, number: int, to_change: bool = False) -> np.ndarray:
        """Return a page. To modify it, set `to_change` and finish writing before requesting another page."""
        if number in self._held:
            self._held.move_to_end(number)
        else:
            path, dtype, shape = self._files[number]
            with self._root[0].open_input_stream(path, compression=None) as file:
                self._hold(
                    number, np.frombuffer(file.read(), dtype).reshape(shape).copy()
                )
        if to_change:
            self._remove_file(number)
        return self._held[number]

    def free(self, number: int) -> None:
        """Drop a page from memory and delete its spill file, if any."""
        if number in self._held:
            self._held_bytes -= self._held.pop(number).nbytes
        self._remove_file(number)

    def take(self, number: int) -> np.ndarray:
        """Remove and return a page."""
        page = self.get(number)
        self.free(number)
        return page

    @cached_property
    def _root(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(self._spill.folder)

    def _hold(self, number: int, page: np.ndarray) -> None:
        while self._held and self._held_bytes + page.nbytes > self._spill.memory:
            evicted_number, evicted_page = self._held.popitem(last=False)
            self._held_bytes -= evicted_page.nbytes
            if evicted_number not in self._files:
                path = f"{self._root[1]}/{self._name}-{next(self._numbers)}"
                with self._root[0].open_output_stream(path, compression=None) as file:
                    self._files[evicted_number] = (
                        path,
                        evicted_page.dtype,
                        evicted_page.shape,
                    )
                    file.write(evicted_page)
                self.bytes_spilled += evicted_page.nbytes
        self._held[number] = page
        self._held_bytes += page.nbytes

    def _remove_file(self, number: int) -> None:
        if number in self._files:
            self._root[0].delete_file(self._files.pop(number)[0])


class PagedArray:
    """A page-backed array indexed by slices or index arrays. Each read or write accesses a page at most once."""

    def __init__(self, pages: Pages, chunks: Iterable[np.ndarray], dtype: np.dtype):
        self._pages = pages
        self._dtype = dtype
        self._numbers = []
        self._size = 0
        self._page_size = pages.page_bytes // dtype.itemsize
        for page in _rechunk(
            self._page_size, (np.asarray(chunk, dtype) for chunk in chunks)
        ):
            self._numbers.append(pages.add(page))
            self._size += len(page)

    def __del__(self) -> None:
        for number in self._numbers:
            self._pages.free(number)

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, key: slice | np.ndarray) -> np.ndarray:
        if not isinstance(key, slice):
            return self.take(key)
        return np.concatenate(
            [
                np.zeros(0, self._dtype),
                *(page[offsets] for page, offsets, _ in self._visits(key)),
            ]
        )

    def __setitem__(self, key: slice | np.ndarray, values: np.ndarray | int) -> None:
        for page, offsets, indices in self._visits(key, to_change=True):
            page[offsets] = values[indices] if np.ndim(values) else values

    def take(
        self,
        positions: np.ndarray,
        view: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> np.ndarray:
        """Gather the elements at non-negative `positions`, applying `view` to each page before indexing it."""
        if len(self._numbers) == 1:
            return view(self._pages.get(self._numbers[0]))[positions]
        result = np.empty(len(positions), view(np.zeros(8, self._dtype)).dtype)
        for page, offsets, indices in self._visits(positions):
            result[indices] = view(page)[offsets]
        return result

    def _visits(
        self, key: slice | np.ndarray, to_change: bool = False
    ) -> Iterator[tuple]:
        """Yield each page that `key` touches, the offsets within that page, and their indices within the selection."""
        size = self._page_size
        if isinstance(key, slice):
            start, stop, _ = key.indices(self._size)
            for page_start in range(
                start - start % size, stop if start < stop else 0, size
            ):
                low = max(start, page_start)
                high = min(stop, page_start + size)
                page = self._pages.get(self._numbers[page_start // size], to_change)
                yield page, slice(low - page_start, high - page_start), slice(
                    low - start, high - start
                )
        else:
            page_idx = (key >> size.bit_length() - 1).astype(
                np.min_scalar_type(len(self._numbers))
            )
            order = np.argsort(page_idx, kind="stable")
            for low, high in pairwise(
                [*np.flatnonzero(run_start_mask(page_idx[order])), len(order)]
            ):
                indices = order[low:high]
                yield self._pages.get(
                    self._numbers[page_idx[indices[0]]], to_change
                ), key[indices] & size - 1, indices


class SpillQueue:
    """An external-memory priority queue of (key, value) rows with unique keys, stored as sorted runs.

    Records are popped in batches. Only the head of each run is guaranteed to be in memory.
    """

    def __init__(self, pages: Pages, runs: Iterable["_Run"] = ()):
        self._pages = pages
        self._runs = list(runs)

    def __bool__(self) -> bool:
        return bool(self._runs)

    def least(self) -> int:
        """Return the minimum key, or the maximum int64 value if the queue is empty."""
        return min(
            (int(run.head[0, 0]) for run in self._runs), default=np.iinfo(np.int64).max
        )

    def push(self, chunks: Iterable[np.ndarray]) -> None:
        """Add records as a new run. Keys must be in ascending order across all chunks."""
        if run := _Run(self._pages, chunks):
            self._runs.append(run)
        if len(self._runs) >= 2 * FAN_IN:
            self._runs.sort(key=len)
            merge_queue, self._runs = (
                SpillQueue(self._pages, self._runs[:FAN_IN]),
                self._runs[FAN_IN:],
            )
            self.push(merge_queue.drain())

    def pop(self, limit: int) -> np.ndarray:
        """Remove and return between 1 and `limit` records with the smallest keys, in key order."""
        heads = [run.ahead(limit + 1) for run in self._runs]
        stride = max(1, limit // (4 * len(self._runs)))
        # Each sampled key represents the `stride` records starting at that key.
        samples = np.sort(np.concatenate([head[::stride, 0] for head in heads]))
        max_key = (
            samples[limit // stride] - 1
            if len(samples) > limit // stride
            else np.iinfo(np.int64).max
        )
        records = np.concatenate(
            [run.pop(bisect_right(run.head[:limit, 0], max_key)) for run in self._runs]
        )
        self._runs = [run for run in self._runs if run]
        return records.take(np.argsort(records[:, 0], kind="stable"), axis=0)

    def drain(self) -> Iterator[np.ndarray]:
        """Pop and yield all records in batches."""
        while self:
            yield self.pop(self._pages.batch)


class _Run:
    """A sorted run: an in-memory `head`, empty only once the run is exhausted, followed by one page per batch."""

    def __init__(self, pages: Pages, chunks: Iterable[np.ndarray]):
        batches = _rechunk(pages.batch, chunks)
        self.head = next(batches, np.zeros((0, 2), np.int64))
        self._pages = pages
        self._rest = deque(map(pages.add, batches))

    def __len__(self) -> int:
        return len(self.head) + self._pages.batch * len(self._rest)

    def ahead(self, size: int) -> np.ndarray:
        while len(self.head) < size and self._rest:
            self.head = np.concatenate(
                [self.head, self._pages.take(self._rest.popleft())]
            )
        return self.head[:size]

    def pop(self, size: int) -> np.ndarray:
        """Pop `size` records. To keep the head non-empty, pop fewer than the last `ahead` call requested."""
        records, self.head = self.head[:size], self.head[size:]
        return records


def _rechunk(size: int, chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Copy the chunks into new arrays of `size` elements. The last array may be shorter."""
    parts, remaining = [], size
    for chunk in chunks:
        while len(chunk) >= remaining:
            yield np.concatenate([*parts, chunk[:remaining]])
            parts, remaining, chunk = [], size, chunk[remaining:]
        parts.append(chunk)
        remaining -= len(chunk)
    if remaining < size:
        yield np.concatenate(parts)
