"""Exact methods that avoid all-pairs comparison in oversized LSH buckets, such as pages generated from one template.

Shingles that occur in exactly the same texts form one *feature*, such as the template or one value of a placeholder.
A text's *profile* lists its features, rarest first. Near-duplicates can differ in only a bounded number of shingles,
so their rarest shared feature is in a short prefix of both profiles (prefix filtering; Chaudhuri, Ganti and Kaushik,
2006). The same holds for the next shared feature, so oversized buckets are split repeatedly while that reduces the
cost. Buckets that can't be split are compared in tiles of bounded size, using signatures and profiles.
"""

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gridharvest.functions.expressions import aliased_columns, once, over
from gridharvest.llm.arrays import (
    HASH_MULTIPLIER,
    expand_segments,
    sizes_to_offsets,
    run_start_mask,
)
from gridharvest.llm.blocks import DocumentBlocks
from gridharvest.llm.minhash import MinHash
from gridharvest.llm.tasks import repartition_fixed
from gridharvest.workspace import stored

# Buckets with more members than this are considered oversized.
MAX_SMALL_BUCKET_SIZE = 16
# Feature budget for one side of a tile. Each text adds a fixed overhead of `_ROW_FEATURES` to its feature count.
TILE_FEATURES = 1 << 17
_ROW_FEATURES = 256
# Assigning a text to one more bucket costs about as much as comparing this many pairs in a tile.
_PAIRS_PER_ASSIGNMENT = 8
_BLOCK_BYTES = 4 << 20

_PAIR_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


def build_shingle_profiles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each text's `features`, and in `before` the cumulative shingle count before each one, then the total.

    Shingles unique to a text are counted first and do not form a feature.
    """

    def hash_shingles(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        hashes = [
            minhash.shingle_hashes(minhash.words_of(text))
            for text in block["text"].to_pylist()
        ]
        return np.concatenate(hashes).view(np.int64), np.repeat(
            np.arange(len(block)), list(map(len, hashes))
        )

    def aggregate_shingles(block: pa.RecordBatch) -> pa.Table:
        shingles, doc_idx = hash_shingles(block)
        doc_hashes = pd.util.hash_array(
            block["doc_id"].to_numpy().view(np.uint64) + HASH_MULTIPLIER
        ).view(np.int64)
        order = np.argsort(shingles)
        run_starts = np.flatnonzero(run_start_mask(shingles[order]))
        counts = np.diff(run_starts, append=len(order))
        doc_set_hashes = np.bitwise_xor.reduceat(doc_hashes[doc_idx[order]], run_starts)
        return pa.table(
            {
                "shingle": shingles[order[run_starts]],
                "count": counts,
                "holders": doc_set_hashes,
            }
        )

    def build_block_profiles(
        block: pa.RecordBatch, shingle_stats: pa.Table
    ) -> pa.Table:
        shingles, doc_idx = hash_shingles(block)
        stats_idx = pd.Index(shingle_stats["shingle"].to_numpy()).get_indexer(shingles)
        unique_counts = np.bincount(doc_idx[stats_idx < 0], minlength=len(block))
        doc_idx = doc_idx[stats_idx >= 0]
        stats_idx = stats_idx[stats_idx >= 0]
        features = shingle_stats["feature"].to_numpy()[stats_idx]
        order = np.lexsort(
            (features, shingle_stats["count"].to_numpy()[stats_idx], doc_idx)
        )
        rows = []
        for doc_features, n_unique in zip(
            np.split(features[order], np.searchsorted(doc_idx, range(1, len(block)))),
            unique_counts,
        ):
            run_starts = np.flatnonzero(run_start_mask(doc_features))
            rows.append(
                (
                    doc_features[run_starts],
                    n_unique + np.append(run_starts, len(doc_features)),
                )
            )
        list_columns = (pa.array(column, pa.list_(pa.int64())) for column in zip(*rows))
        return pa.table(
            [block["doc_id"], *list_columns], ["doc_id", "features", "before"]
        )

    blocks = DocumentBlocks(texts, _BLOCK_BYTES)
    # Each shingle's window partition has at most one row per block.
    shingle_stats = blocks.ask(
        aggregate_shingles, "shingle long, count long, holders long"
    ).selectExpr(
        "block",
        "shingle",
        f"sum(count) {over('shingle')} AS count",
        f"bit_xor(holders) {over('shingle')} AS feature",
    )
    return blocks.answer(
        shingle_stats.where("count > 1"),
        build_block_profiles,
        "doc_id long, features array<long>, before array<long>",
    )


def split_buckets_by_features(profiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Return `bucket`, `size`, `doc_id` and `group` such that near-duplicates from different groups share a bucket.

    `profiles` must also include each text's `group` and `n_shingles`. A split is accepted only if it at least halves
    the remaining candidate pairs, which bounds both the depth and the total work.
    """
    join_keys = ["doc_id", "group", "n_shingles"]
    root_bucket_exprs = [
        "0L AS bucket",
        "0L AS size",
        "double('inf') AS pairs",
        "0 AS place",
        "0L AS shared",
    ]
    oversized = profiles.selectExpr(
        *join_keys,
        *root_bucket_exprs,
        f"{_max_missing_shingles(minhash, '0')} AS slack",
    )
    finished_dfs = []
    while not finished_dfs or not oversized.isEmpty():
        assignments = stored(_assign_sub_buckets(oversized.join(profiles, join_keys)))
        bucket_stats = stored(_compute_bucket_stats(assignments))
        parents = bucket_stats.groupBy("parent").agg(
            *aliased_columns(futile="2 * sum(pairs) > max(parent_pairs)")
        )
        rejected_splits = stored(parents.where("futile"))
        unsplit_df = oversized.join(
            rejected_splits.selectExpr("parent AS bucket"), "bucket", "left_semi"
        )
        split_df = assignments.join(
            bucket_stats.join(rejected_splits, "parent", "left_anti"), "bucket"
        ).selectExpr(
            *oversized.drop("slack").columns,
            f"{_max_missing_shingles(minhash, 'smallest')} AS slack",
            "skipped",
            f"size > {MAX_SMALL_BUCKET_SIZE} AND pairs > {_PAIRS_PER_ASSIGNMENT} * placings AS goes_on",
        )
        split_df = split_df.where("skipped <= slack").drop("skipped")
        combined_df = stored(
            split_df.unionByName(unsplit_df.selectExpr("*", "false AS goes_on"))
        )
        finished_dfs.append(
            combined_df.where("NOT goes_on").select("bucket", "size", "doc_id", "group")
        )
        oversized = combined_df.where("goes_on").drop("goes_on")
    return stored(reduce(DataFrame.union, finished_dfs))


def find_links_tiled(
    oversized: DataFrame, profiles: DataFrame, minhash: MinHash, tile_features: int
) -> DataFrame:
    """Return enough edges (`a`, `b`) to connect all groups whose texts share a bucket and have similar profiles.

    Buckets with the same largest group (`main`) are merged if they overlap enough for that to reduce the pair count.
    Each resulting bucket is split into chunks: first the texts outside the main group, then the main group's texts.
    Main-group chunks don't need to be compared with each other.
    """
    group_counts = oversized.groupBy("bucket", "group").count()
    main_groups = group_counts.groupBy("bucket").agg(
        *aliased_columns(main="max(struct(count, group)).group")
    )
    with_main_group = stored(oversized.join(stored(main_groups), "bucket"))
    merge_flags = with_main_group.groupBy("main").agg(
        *aliased_columns(pays="power(count(DISTINCT doc_id), 2) <= sum(double(size))")
    )
    bucket_keys = ["main", "apart"]
    members = with_main_group.join(stored(merge_flags), "main").selectExpr(
        "main", "IF(pays, 0, bucket) AS apart", "doc_id"
    )
    members = stored(members.distinct()).join(profiles, "doc_id")

    def chunk_count_expr(condition: str) -> str:
        return f"ceil(sum(if({condition}, size(features) + {_ROW_FEATURES}, 0)) / {tile_features})"

    chunk_counts = members.groupBy(*bucket_keys).agg(
        *aliased_columns(
            n_stray=chunk_count_expr("group != main"),
            n_main=chunk_count_expr("group = main"),
        )
    )
    chunk_expr = "if(group != main, pmod(xxhash64(doc_id), n_stray), n_stray + pmod(xxhash64(doc_id), n_main))"
    partner_chunks_expr = (
        "sequence(0, if(group != main, n_stray + n_main, n_stray) - 1)"
    )
    tiles = (
        members.join(stored(chunk_counts.where("n_stray > 0")), bucket_keys)
        .selectExpr(
            "* EXCEPT (n_stray, n_main)",
            f"{chunk_expr} AS chunk",
            f"explode({partner_chunks_expr}) AS partner",
        )
        .selectExpr(
            "*", "least(chunk, partner) AS low", "greatest(chunk, partner) AS high"
        )
    )

    def find_links(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, minhash)

    return (
        repartition_fixed(tiles, *bucket_keys, "low", "high")
        .groupBy(*bucket_keys, "low", "high")
        .applyInArrow(find_links, "a long, b long")
    )


def _max_missing_shingles(minhash: MinHash, min_size_expr: str) -> str:
    """Return SQL for how many of a text's shingles a near-duplicate with at least `min_size_expr` shingles can lack."""
    numerator, denominator = minhash.threshold.as_integer_ratio()
    size_bound = f"({denominator} * n_shingles - {numerator} * {min_size_expr}) div {denominator + numerator}"
    return (
        f"least({denominator - numerator} * n_shingles div {denominator}, {size_bound})"
    )


def _assign_sub_buckets(members: DataFrame) -> DataFrame:
    """Explode each member into one row per candidate next shared feature, plus one if it may share no more features.

    Features before `place` are already consumed: `shared` of their shingles led to the current bucket, and the rest
    count as mismatches.
    """
    prefix_expr = "filter(slice(before, place + 1, int(slack) + 2), passed -> passed - shared <= slack)"
    return (
        members.selectExpr("*", once(n_choices=f"size({prefix_expr})"))
        .where("n_choices > 0")
        .selectExpr("*", "explode(sequence(place, place + n_choices - 1)) AS choice")
        .selectExpr(
            "doc_id",
            "group",
            "n_shingles",
            "bucket AS parent",
            "pairs AS parent_pairs",
            "xxhash64(bucket, get(features, choice)) AS bucket",
            "least(choice + 1, size(features)) AS place",
            "shared + coalesce(get(before, choice + 1) - before[choice], 0) AS shared",
            "before[choice] - shared AS skipped",
            "place + n_choices - choice AS next_choices",
        )
    )


def _compute_bucket_stats(assignments: DataFrame) -> DataFrame:
    """For each multi-group bucket, count cross-group `pairs` and the assignments another split needs (`placings`)."""
    bucket_keys = ["parent", "parent_pairs", "bucket"]
    group_stats = assignments.groupBy(*bucket_keys, "group").agg(
        *aliased_columns(
            n="count(*)", smallest="min(n_shingles)", placings="sum(next_choices)"
        )
    )
    pairs_expr = "(power(sum(n), 2) - sum(power(n, 2))) / 2"
    aggregations = aliased_columns(
        size="sum(n)",
        pairs=pairs_expr,
        smallest="min(smallest)",
        placings="sum(placings)",
        groups="count(*)",
    )
    return group_stats.groupBy(*bucket_keys).agg(*aggregations).where("groups > 1")


def _find_tile_links(tile: pa.Table, minhash: MinHash) -> pa.Table:
    column_names = "doc_id", "chunk", "partner", "group", "n_shingles"
    doc_ids, chunks, partner_chunks, groups, shingle_counts = (
        tile[name].to_numpy().copy() for name in column_names
    )
    signatures = minhash.matrix(tile["signature"].combine_chunks())
    band_keys = minhash.band_keys(signatures)
    links = []
    features, cumulative_counts = (
        tile[name].combine_chunks() for name in ("features", "before")
    )
    feature_counts = features.value_lengths().to_numpy()
    offsets, (codes, distinct_features) = sizes_to_offsets(
        feature_counts
    ), pd.factorize(features.flatten().to_numpy())
    weights = np.delete(
        np.diff(cumulative_counts.flatten()),
        sizes_to_offsets(feature_counts + 1)[1:-1] - 1,
    )
    row_weights = np.zeros(len(distinct_features))

    def count_shared_shingles(row: int, candidates: np.ndarray) -> np.ndarray:
        row_slice, (candidate_idx, positions) = slice(
            *offsets[row : row + 2]
        ), expand_segments(feature_counts[candidates])
        row_weights[codes[row_slice]] = weights[row_slice]
        shared_counts = np.bincount(
            candidate_idx,
            row_weights[codes[offsets[candidates][candidate_idx] + positions]],
            len(candidates),
        )
        row_weights[codes[row_slice]] = 0
        return shared_counts.astype(np.int64)

    for row in np.flatnonzero(chunks <= partner_chunks).tolist():
        candidates = np.flatnonzero(
            (chunks == partner_chunks[row]) & (groups != groups[row])
        )
        candidates = candidates[
            (candidates > row) | (chunks[row] != partner_chunks[row])
        ]
        candidates = candidates[(band_keys[candidates] == band_keys[row]).any(axis=1)]
        if len(candidates):
            row_signature = np.broadcast_to(
                signatures[row], (len(candidates), minhash.hashes)
            )
            candidates = candidates[
                minhash.plausible(row_signature, signatures[candidates])
            ]
            total_sizes = shingle_counts[row] + shingle_counts[candidates]
            for match in candidates[
                minhash.similar(
                    total_sizes,
                    total_sizes - 2 * count_shared_shingles(row, candidates),
                )
            ].tolist():
                if groups[match] != groups[row]:
                    links.append(
                        {
                            "a": min(doc_ids[[row, match]]),
                            "b": max(doc_ids[[row, match]]),
                        }
                    )
                    groups[groups == groups[row]] = groups[match]
    return pa.Table.from_pylist(links, _PAIR_SCHEMA)
