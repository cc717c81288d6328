"""Exact substring deduplication using suffix arrays over shards of the corpus.

A *window* is a substring of `length` bytes within one document. Equal windows have the same anchor, and all windows
with the same anchor go to the same shard, so shards can be processed independently:

1. Count anchors across the corpus. A window whose anchor occurs only once can't be a duplicate and is skipped.
2. Derive each anchor's shard key (`home`) from one of the documents that contain it, so a copied passage stays in one
   *segment*. Only very frequent text is split at every anchor, which spreads it across shards and keeps the number of
   distinct segments small.
3. Deduplicate identical segments: only the first is suffix-sorted, and the rest are marked as duplicates in full. This
   prevents shard skew even when a third of all documents share a passage.
4. Build a suffix array with longest common prefix (LCP) lengths for each shard by external induced sorting. In each run
   of suffixes that share `length` bytes, every window except the earliest is a duplicate.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gridharvest.functions.expressions import let, aliased_columns, once, over
from gridharvest.llm.anchors import AnchorRuns, compute_anchor_runs
from gridharvest.llm.arrays import (
    HASH_MULTIPLIER,
    expand_segments,
    flatten_binary_array,
    sizes_to_offsets,
    run_start_mask,
)
from gridharvest.llm.blocks import DocumentBlocks
from gridharvest.llm.induced_sorting import iter_sorted_suffixes
from gridharvest.llm.spill import PagedArray, Pages, SpillConfig
from gridharvest.llm.tasks import (
    TEXT_BYTES,
    Batches,
    map_batches,
    checkpoint_and_cleanup,
    create_task_folder,
)

WINDOW_BYTES = 100
BLOCK_BYTES, SHARD_BYTES = 8 << 20, 1 << 20
SEGMENT_WINDOWS = 4096
# An anchor is frequent, and is split, when its total count or mean count per block containing it reaches these limits.
FREQUENT_COUNT, FREQUENT_PER_BLOCK = 1 << 15, 8
# The shard key changes at this byte interval within a document, which spreads long documents across shards.
_SHARD_KEY_BYTES = 1 << 16


def remove_repeats(
    docs: DataFrame,
    length: int = WINDOW_BYTES,
    whole_characters: bool = False,
    spill: SpillConfig | None = None,
) -> DataFrame:
    """Add or replace `removed` (sorted byte ranges from `find_repeated_ranges`) and `kept` (the remaining bytes).

    With `whole_characters`, partially repeated characters are retained so that `kept` is valid UTF-8.
    All rows and other columns are preserved. Null text is treated as empty, and nothing is removed from rows with a
    null `doc_id`. Rows with the same `doc_id` are treated as copies of one row and have the same ranges removed.
    Empty input produces empty output.
    """
    ranges = find_repeated_ranges(docs, length, spill=spill)
    doc_ranges = ranges.groupBy("doc_id").agg(
        *aliased_columns(removed="sort_array(collect_list(struct(start, stop)))")
    )
    removed = "coalesce(removed, array())"
    if whole_characters:
        snapped = f"struct({_snap_to_char_boundary('gap.start', '+')} AS start, {_snap_to_char_boundary('gap.stop', '-')} AS stop)"
        removed = let(
            "bytes",
            TEXT_BYTES,
            f"filter(transform({removed}, gap -> {snapped}), g -> g.start < g.stop)",
        )
    starts = "array_prepend(removed.stop, 0L)"
    stops = "array_append(removed.start, bigint(length(bytes)))"
    kept_parts = f"zip_with({starts}, {stops}, (start, stop) -> string(substr(bytes, start + 1, stop - start)))"
    return (
        docs.drop("removed", "kept")
        .join(doc_ranges, "doc_id", "left")
        .selectExpr("* EXCEPT (removed)", once(removed=removed))
        .selectExpr(
            "*",
            once(
                kept=let("bytes", TEXT_BYTES, f"binary(array_join({kept_parts}, ''))")
            ),
        )
    )


def find_repeated_ranges(
    docs: DataFrame,
    length: int = WINDOW_BYTES,
    shard_bytes: int = SHARD_BYTES,
    spill: SpillConfig | None = None,
) -> DataFrame:
    """Return `doc_id`, `start` and `stop` for each maximal UTF-8 byte range covered by windows that occur earlier.

    Occurrences are ordered by document id, then by offset, and may overlap. Null text is treated as empty. Rows with a
    null `doc_id` are dropped, and rows with the same `doc_id` are deduplicated by keeping the minimum text.

    Empty input produces no rows. Computing anchors for a long text takes about 25 bytes of memory per input byte.
    Sorting stays within `spill.memory` and spills the rest to `spill.folder`, which defaults to a new directory in the
    shared folder.
    """
    if length < 2:
        raise ValueError("A window needs at least two bytes.")
    spill = spill or SpillConfig(create_task_folder(docs.sparkSession, "spill"))
    segments = checkpoint_and_cleanup(
        _find_candidate_segments(docs, length).selectExpr(
            "*", "unhex(sha2(text, 256)) AS digest"
        )
    )
    deduped = segments.groupBy("digest").agg(
        *aliased_columns(first="min(struct(doc_id, start, home, text))")
    )
    deduped = checkpoint_and_cleanup(deduped.select("digest", "first.*"))
    duplicates = (
        segments.selectExpr("digest", "doc_id", "start", "start + length(text) AS stop")
        .join(deduped.selectExpr("digest", "struct(doc_id, start) AS first"), "digest")
        .where("first != struct(doc_id, start)")
    )
    (n_bytes,) = deduped.selectExpr("coalesce(sum(length(text)), 1)").first()
    sharded = deduped.selectExpr(
        f"int(pmod(home, {ceil(n_bytes / shard_bytes)})) AS shard",
        "doc_id",
        "start",
        "text",
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repeats = map_batches(
        sharded.repartitionById(n_partitions, "shard").sortWithinPartitions(
            "shard", "doc_id", "start"
        ),
        partial(_find_repeats_by_shard, length=length, spill=spill),
        "doc_id long, start long, stop long",
    )
    return checkpoint_and_cleanup(
        _merge_overlapping_ranges(repeats.union(duplicates.select(*repeats.columns)))
    )


def _find_candidate_segments(docs: DataFrame, length: int) -> DataFrame:
    """Return `doc_id`, `start`, `home` and `text` for segments of possibly repeated windows that share a shard key.

    Each block looks up corpus-wide statistics in two passes: first for its anchors, then for the individual windows of
    the anchors flagged as frequent.
    """

    def compute_block_runs(block: pa.RecordBatch, stats: pa.Table | None) -> AnchorRuns:
        frequent_anchors = (
            []
            if stats is None
            else stats.filter(stats["frequent"])["anchor"].to_numpy()
        )
        return compute_anchor_runs(
            block["text"], length, pd.Index(frequent_anchors, np.int64)
        )

    def count_anchors(block: pa.RecordBatch, stats: pa.Table | None = None) -> pa.Table:
        runs = compute_block_runs(block, stats)
        if stats is not None:
            runs = AnchorRuns(*(column[runs.anchors != runs.least] for column in runs))
        hash_inputs = (
            block["doc_id"].to_numpy().view(np.uint64)[runs.texts] * HASH_MULTIPLIER
        )
        hash_inputs += runs.starts.view(np.uint64) // _SHARD_KEY_BYTES
        hash_inputs = np.where(
            runs.anchors == runs.least, hash_inputs, runs.least.view(np.uint64)
        )
        shard_keys = (hash_inputs * HASH_MULTIPLIER >> 33).astype(np.int32)
        anchors = pa.table(
            {"anchor": runs.anchors, "home": shard_keys, "count": runs.counts}
        )
        return anchors.group_by("anchor", use_threads=False).aggregate(
            [("home", "min"), ("count", "sum")]
        )

    def extract_segments(block: pa.RecordBatch, stats: pa.Table) -> pa.Table:
        runs = compute_block_runs(block, stats)
        stats_indices = pd.Index(stats["anchor"].to_numpy()).get_indexer(runs.anchors)
        shard_keys = np.append(stats["home"].to_numpy(), -1)[stats_indices]
        first_runs = np.flatnonzero(
            run_start_mask(shard_keys) | run_start_mask(runs.texts)
        )
        window_counts = np.add.reduceat(runs.sizes, first_runs) * (
            shard_keys[first_runs] >= 0
        )
        group_indices, segment_indices = expand_segments(
            -(-window_counts // SEGMENT_WINDOWS)
        )
        first_runs = first_runs[group_indices]
        window_offsets = segment_indices * SEGMENT_WINDOWS
        doc_indices = runs.texts[first_runs]
        starts = runs.starts[first_runs] + window_offsets
        sizes = (
            np.minimum(window_counts[group_indices] - window_offsets, SEGMENT_WINDOWS)
            + length
            - 1
        )
        data, offsets = flatten_binary_array(block["text"])
        segments = [
            data[start : start + size].tobytes()
            for start, size in zip(offsets[doc_indices] + starts, sizes)
        ]
        columns = [
            block["doc_id"].take(doc_indices),
            starts,
            shard_keys[first_runs],
            pa.array(segments, pa.binary()),
        ]
        return pa.table(columns, ["doc_id", "start", "home", "text"])

    blocks = DocumentBlocks(docs, BLOCK_BYTES)
    schema = "anchor long, home_min int, count_sum long"
    anchor_stats = _find_duplicate_anchors(blocks.ask(count_anchors, schema))
    window_stats = _find_duplicate_anchors(
        blocks.ask_again(anchor_stats.where("frequent"), count_anchors, schema)
    )
    stats = anchor_stats.union(window_stats.selectExpr("* EXCEPT (frequent)", "false"))
    return blocks.answer(
        stats, extract_segments, "doc_id long, start long, home long, text binary"
    )


def _find_duplicate_anchors(counts_df: DataFrame) -> DataFrame:
    """Return statistics for anchors that occur more than once. Each anchor's partition has at most one row per block."""
    count, block_avg = (
        f"{agg_func}(count_sum) {over('anchor')}" for agg_func in ("sum", "avg")
    )
    frequent = f"{count} >= {FREQUENT_COUNT} OR {block_avg} >= {FREQUENT_PER_BLOCK} AS frequent"
    shard_key = f"min(home_min) {over('anchor')} AS home"
    return (
        counts_df.selectExpr(
            "block", "anchor", shard_key, frequent, f"{count} AS count"
        )
        .where("count > 1")
        .drop("count")
    )


def _find_repeats_by_shard(
    batches: Batches, length: int, spill: SpillConfig
) -> Batches:
    def split_by_shard() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            for start, stop in pairwise(
                [*np.flatnonzero(run_start_mask(shard_ids)), len(batch)]
            ):
                yield shard_ids[start], batch[start:stop]

    for _, shard_batches in groupby(split_by_shard(), itemgetter(0)):
        with Pages(spill) as pages:
            yield from _find_shard_repeats(
                map(itemgetter(1), shard_batches), length, pages
            )


def _find_shard_repeats(segments: Batches, length: int, pages: Pages) -> Batches:
    """Yield the byte ranges covered by repeated windows in one shard. `segments` must be in corpus order."""
    metadata_pages = []

    def iter_texts() -> Iterator[np.ndarray]:
        for batch in segments:
            text, offsets = flatten_binary_array(batch["text"])
            metadata_pages.append(
                pages.add(np.stack([batch["doc_id"], batch["start"], np.diff(offsets)]))
            )
            yield text

    data = pages.write(iter_texts(), np.uint8)
    batch_start = 0
    mask = pages.write(
        (_window_start_mask(pages.get(number)[2], length) for number in metadata_pages),
        bool,
    )
    _unmark_first_occurrences(data, mask, length, pages)
    for doc_ids, segment_starts, sizes in map(pages.take, metadata_pages):
        offsets = sizes_to_offsets(sizes)
        batch_mask = mask[batch_start : batch_start + offsets[-1]]
        batch_start = batch_start + offsets[-1]
        starts, stops = (
            np.flatnonzero(np.diff(batch_mask, prepend=False)).reshape(-1, 2).T
        )
        segment_indices = np.searchsorted(offsets, starts, "right") - 1
        shifts = segment_starts[segment_indices] - offsets[segment_indices]
        columns = [
            doc_ids[segment_indices],
            starts + shifts,
            stops + shifts + length - 1,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "stop"])


def _window_start_mask(sizes: np.ndarray, length: int) -> np.ndarray:
    counts = np.column_stack([sizes - length + 1, np.full(len(sizes), length - 1)])
    return np.repeat(np.tile([True, False], len(sizes)), counts.ravel())


def _unmark_first_occurrences(
    data: PagedArray, mask: PagedArray, length: int, pages: Pages
) -> None:
    """Clear `mask` at the first occurrence in each group of equal windows. A group may span many suffix batches."""
    earliest = sentinel = len(data)
    for positions, lcp in iter_sorted_suffixes(data, length, pages):
        window_starts = np.append(
            earliest, np.where(mask[positions], positions, sentinel)
        )
        group_mins = np.minimum.reduceat(
            window_starts, np.append(0, np.flatnonzero(lcp < length) + 1)
        )
        first_occurrences = group_mins[:-1]
        earliest = group_mins[-1]
        mask[first_occurrences[first_occurrences < sentinel]] = False
    mask[earliest : earliest + 1] = False


def _merge_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    preceding_rows = over(
        "doc_id", order="start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return (
        ranges.selectExpr(
            "*", f"if(start <= max(stop) {preceding_rows}, NULL, start) AS opening"
        )
        .selectExpr(
            "doc_id", f"max(opening) {over('doc_id', order='start')} AS start", "stop"
        )
        .groupBy("doc_id", "start")
        .agg(*aliased_columns(stop="max(stop)"))
    )


def _snap_to_char_boundary(position: str, sign: str) -> str:
    """Build a SQL expression for the nearest UTF-8 character boundary in `bytes`, in the direction of `sign`."""
    candidates = [f"{position} {sign} {step}" for step in range(4)]
    cases = " ".join(
        f"WHEN substr(bytes, {pos} + 1, 1) NOT BETWEEN X'80' AND X'BF' THEN {pos}"
        for pos in candidates
    )
    return f"CASE {cases} ELSE {position} END"
