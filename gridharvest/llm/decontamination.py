"""Detect benchmark contamination in documents using word-level Wu-Manber search."""

from collections import defaultdict
from functools import reduce
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame

from gridharvest.functions.expressions import aliased_columns
from gridharvest.llm.arrays import expand_segments, sizes_to_offsets, split_words
from gridharvest.llm.tasks import (
    TEXT_BYTES,
    Batches,
    select_id_and_text,
    map_batches,
    prepare_session,
    checkpoint_and_cleanup,
)
from gridharvest.llm.wu_manber import WuManber

WINDOW_WORDS = 10
# Approximate amount of benchmark text indexed per broadcast. Larger benchmarks are partitioned and need one scan per
# partition; each partition's index is released before the next is built.
PART_BYTES = 8 << 20

# Words consist of ASCII letters, digits and any non-ASCII bytes.
_WORD_BYTES = (ascii_letters + digits).encode() + bytes(range(0x80, 0x100))
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `hit_words` (sorted 0-based positions) and `item_ids` (sorted strings) per document.

    A window is an n-gram of `window_words` words from an item's `text`, or the whole text if it is shorter. Matching
    ignores ASCII case. A word is a hit if it falls inside a matched window. Document texts are not shuffled.

    Null text has no words, in both documents and items. Items with a null `item_id` produce hits but aren't listed,
    and duplicate item ids are listed once. Rows with a null `doc_id` are dropped; rows with the same `doc_id` are
    merged, taking the union of their hits and the maximum word count. Other columns are ignored. Empty `docs` gives
    empty output, and an empty benchmark gives no hits. Long texts are searched in full, using memory proportional to
    their word count.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    sc = prepare_session(docs.sparkSession).sparkContext
    texts = select_id_and_text(docs)
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", f"{TEXT_BYTES} AS text"
    ).distinct()
    (n_partitions,) = items.selectExpr(
        f"coalesce(ceil(sum(8 + length(text)) / {part_bytes}), 1)"
    ).first()

    def broadcast_index(partition: int) -> Broadcast:
        partition_items = items.filter(
            f"pmod(xxhash64(item_id, text), {n_partitions}) = {partition}"
        ).toArrow()
        return sc.broadcast(_WindowIndex(partition_items, window_words))

    def find_hits(index_bc: Broadcast) -> DataFrame:
        def search_batches(batches: Batches) -> Batches:
            return map(index_bc.value.hits, batches)

        return map_batches(
            texts,
            search_batches,
            "doc_id long, n_words long, hit_words array<long>, item_ids array<string>",
        )

    def checkpoint_hits(partition: int) -> DataFrame:
        index_bc = broadcast_index(partition)
        try:
            return checkpoint_and_cleanup(
                find_hits(index_bc).filter("size(hit_words) > 0")
            )
        finally:
            index_bc.destroy(blocking=True)

    union_exprs = {
        name: f"array_sort(array_distinct(flatten(collect_set({name}))))"
        for name in ("hit_words", "item_ids")
    }
    # The last scan stays lazy and unfiltered, so it also supplies the rows for documents without hits.
    hits = reduce(
        DataFrame.union,
        [*map(checkpoint_hits, range(1, n_partitions)), find_hits(broadcast_index(0))],
    )
    return hits.groupBy("doc_id").agg(
        *aliased_columns(n_words="max(n_words)", **union_exprs)
    )


class _WindowIndex:
    """Index of the distinct windows in a set of benchmark items, encoded as word ids. Each window length has its own
    matcher, so that a short item doesn't reduce the Wu-Manber shift distances for the others.
    """

    def __init__(self, items: pa.Table, window_words: int):
        words, offsets = split_words(
            items["text"].combine_chunks(), _NORMALIZATION_TABLE
        )
        self._vocabulary = words.unique()
        self._item_ids = items["item_id"].to_pylist()
        self._searches = []
        word_ids = self._numbers(words)
        word_counts = np.diff(offsets)
        window_lengths = np.minimum(word_counts, window_words)
        for length in np.unique(window_lengths[window_lengths > 0]):
            item_idx, positions = expand_segments(
                (word_counts - length + 1) * (window_lengths == length)
            )
            windows = sliding_window_view(word_ids, length)[
                offsets[item_idx] + positions
            ]
            patterns, pattern_idx, counts = np.unique(
                windows, axis=0, return_inverse=True, return_counts=True
            )
            self._searches.append(
                (
                    WuManber(patterns),
                    item_idx[np.argsort(pattern_idx.ravel())],
                    sizes_to_offsets(counts),
                )
            )

    def hits(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        words, offsets = split_words(docs["text"], _NORMALIZATION_TABLE)
        word_ids = self._numbers(words)
        is_hit = np.zeros(len(words), bool)
        items_by_doc = defaultdict(set)
        for matcher, item_idx, item_offsets in self._searches:
            starts, pattern_idx = matcher.search(word_ids)
            doc_idx = np.searchsorted(offsets, starts, "right") - 1
            within_doc = starts + matcher.length <= offsets[doc_idx + 1]
            is_hit[starts[within_doc, None] + np.arange(matcher.length)] = True
            for doc, pattern in set(
                zip(doc_idx[within_doc].tolist(), pattern_idx[within_doc].tolist())
            ):
                items_by_doc[doc].update(
                    item_idx[item_offsets[pattern] : item_offsets[pattern + 1]].tolist()
                )
        hit_positions = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hit_positions, offsets)
        item_ids = [
            list({self._item_ids[item] for item in items_by_doc[doc]} - {None})
            for doc in range(len(docs))
        ]
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_words": np.diff(offsets),
                "hit_words": pa.ListArray.from_arrays(
                    hit_offsets,
                    hit_positions - np.repeat(offsets[:-1], np.diff(hit_offsets)),
                ),
                "item_ids": pa.array(item_ids, pa.list_(pa.string())),
            }
        )

    def _numbers(self, words: pa.Array) -> np.ndarray:
        return (
            pc.index_in(words, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
