"""Near-duplicate detection with MinHash LSH, sequential Bayesian pruning and exact verification.

Texts with identical words are deduplicated first, so exact duplicates add no further cost. The unique documents are
bucketed by LSH band. Small buckets emit all their pairs as candidates. Large buckets first compare each member with
one pivot, which connects a group of near duplicates in linear time. Members still in different groups are resolved
by the `crowds` module. No potential link is dropped, and texts are shuffled only for unpruned pairs and large buckets.

Texts and signatures are checkpointed. Groups and large-bucket members are materialized as tables, so that Spark has
size statistics for these usually small datasets when planning the many stages that use them.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, struct

from gridharvest.functions.expressions import aliased_columns
from gridharvest.llm.crowds import (
    MAX_SMALL_BUCKET_SIZE,
    TILE_FEATURES,
    find_links_tiled,
    build_shingle_profiles,
    split_buckets_by_features,
)
from gridharvest.llm.minhash import MinHash
from gridharvest.llm.tasks import (
    TEXT_BYTES,
    Batches,
    select_id_and_text,
    map_batches,
    checkpoint_and_cleanup,
)
from gridharvest.operators.graphs import find_connected_components
from gridharvest.operators.scaling import attach, prefilter_by_key_hash
from gridharvest.session import use_large_bloom_filters
from gridharvest.workspace import stored

# Deterministic tie-breaker: among rows that share a `doc_id`, the one with the lowest text hash is used.
_TEXT_HASH = f"xxhash64({TEXT_BYTES})"


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash | None = None, tile_features: int = TILE_FEATURES
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_shingles`, `component_id` (the minimum id in its group) and `kept`.

    Texts are ASCII-lowercased and tokenized on ASCII whitespace. By default, documents are linked if their five-word
    shingle sets have a Jaccard similarity of at least 0.8. Every link is verified on the exact sets.

    Null or blank texts have no shingles and no links. Rows with a null `doc_id` are dropped, and rows that share one
    are deduplicated deterministically. Other columns are ignored, and an empty input yields no rows. Texts are never
    truncated; verifying a pair takes about 30 bytes of memory per byte of its two texts.
    """
    minhash = minhash or MinHash()
    texts = select_id_and_text(docs).withColumn("version", expr(_TEXT_HASH))
    sketches = checkpoint_and_cleanup(
        _min_row_per_key(_compute_sketches(texts, minhash), "doc_id")
    )
    unique_sketches = checkpoint_and_cleanup(
        _min_row_per_key(sketches.filter("n_shingles > 0"), "digest")
    )
    members = checkpoint_and_cleanup(_assign_lsh_buckets(unique_sketches, minhash))
    large_buckets = members.filter(f"size > {MAX_SMALL_BUCKET_SIZE}")
    pivot_pairs = large_buckets.filter("doc_id != pivot").select("pivot", "doc_id")
    pairs = checkpoint_and_cleanup(
        _prune_candidate_pairs(
            _small_bucket_pairs(members, "doc_id").union(pivot_pairs),
            unique_sketches,
            minhash,
        )
    )

    candidate_ids = (
        pairs.selectExpr("explode(array(a, b)) AS doc_id")
        .union(large_buckets.select("doc_id"))
        .distinct()
    )
    with use_large_bloom_filters(docs.sparkSession):
        versions = unique_sketches.join(candidate_ids, "doc_id").select(
            "doc_id", "version"
        )
        candidate_texts = checkpoint_and_cleanup(
            prefilter_by_key_hash(texts, versions, versions.columns)
            .drop("version")
            .dropDuplicates(["doc_id"])
        )
    groups = stored(
        find_connected_components(
            _verify_candidate_pairs(pairs, candidate_texts, minhash), stored
        ).toDF("doc_id", "group")
    )
    group_links = _find_large_bucket_links(
        _with_group_id(large_buckets, groups),
        unique_sketches,
        candidate_texts,
        minhash,
        tile_features,
    )

    grouped = _with_group_id(unique_sketches.select("doc_id", "digest"), groups)
    grouped = grouped.join(
        find_connected_components(group_links, stored).toDF("group", "bridged"),
        "group",
        "left",
    )
    grouped = grouped.selectExpr(
        "doc_id", "digest", "coalesce(bridged, group) AS group"
    )
    components = attach(
        grouped,
        grouped.groupBy("group").agg(*aliased_columns(least="min(doc_id)")),
        "group",
    )
    return sketches.join(
        components.select("digest", "least"), "digest", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(least, doc_id) AS component_id",
        "doc_id = coalesce(least, doc_id) AS kept",
    )


def remove_near_duplicates(
    docs: DataFrame, minhash: MinHash | None = None
) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups`; for a repeated id, keep the row that was compared.

    The ids to drop are materialized so that Spark knows their size and avoids shuffling text if it can broadcast them.
    """
    row_counts = docs.groupBy(*aliased_columns(doc_id="bigint(doc_id)")).count()
    duplicate_ids = stored(
        find_near_duplicate_groups(docs, minhash)
        .join(row_counts, "doc_id")
        .filter("NOT kept OR count > 1")
    )
    repeated_id_rows = docs.join(
        duplicate_ids.filter("kept"), "doc_id", "left_semi"
    ).groupBy("doc_id")
    deduplicated_rows = repeated_id_rows.agg(
        *aliased_columns(row=f"min_by(struct(*), {_TEXT_HASH})")
    ).select("row.*")
    return (
        docs.filter("doc_id IS NOT NULL")
        .join(duplicate_ids, "doc_id", "left_anti")
        .to(docs.schema)
        .unionByName(deduplicated_rows)
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in batches:
            columns = zip(*map(minhash.sketch, batch["text"].to_pylist()))
            names = ["doc_id", "version", "n_shingles", "digest", "signature"]
            yield pa.record_batch(
                [batch["doc_id"], batch["version"], *map(pa.array, columns)], names
            )

    return map_batches(
        texts,
        sketch_batches,
        "doc_id long, version long, n_shingles long, digest binary, signature binary",
    )


def _min_row_per_key(df: DataFrame, key: str) -> DataFrame:
    return (
        df.groupBy(key)
        .agg(F.min(struct(*df.drop(key).columns)).alias("least"))
        .select(key, "least.*")
    )


def _with_group_id(df: DataFrame, groups: DataFrame) -> DataFrame:
    return df.join(groups, "doc_id", "left").withColumn(
        "group", coalesce("group", "doc_id")
    )


def _assign_lsh_buckets(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return `bucket`, `doc_id`, `pivot` and `size` for each member of an LSH bucket with more than one document."""
    band_size = minhash.band_hashes
    band_exprs = ", ".join(
        f"xxhash64({n}, substr(signature, {n * band_size + 1}, {band_size}))"
        for n in range(minhash.bands)
    )
    assignments = sketches.selectExpr(
        f"explode(array({band_exprs})) AS bucket", "doc_id"
    )
    buckets = (
        assignments.groupBy("bucket")
        .agg(*aliased_columns(pivot="min(doc_id)", size="count(*)"))
        .filter("size > 1")
    )
    return attach(assignments, buckets, "bucket")


def _small_bucket_pairs(members: DataFrame, group_col: str) -> DataFrame:
    """Return the candidate pairs (`a`, `b`) that share a small bucket but belong to different groups."""
    small_buckets = members.filter(f"size <= {MAX_SMALL_BUCKET_SIZE}").select(
        "bucket", "doc_id", group_col
    )
    pairs = small_buckets.toDF("bucket", "a", "group_a").join(
        small_buckets.toDF("bucket", "b", "group_b"), "bucket"
    )
    return pairs.filter("a < b AND group_a != group_b").select("a", "b")


def _prune_candidate_pairs(
    pairs: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    def prune_batches(batches: Batches) -> Batches:
        for batch in batches:
            left, right = (minhash.matrix(batch[f"signature_{side}"]) for side in "ab")
            yield batch.select(["a", "b"]).take(minhash.plausible(left, right))

    return map_batches(
        _join_pair_values(pairs.distinct(), sketches, "signature"),
        prune_batches,
        "a long, b long",
    )


def _verify_candidate_pairs(
    pairs: DataFrame, candidate_texts: DataFrame, minhash: MinHash
) -> DataFrame:
    def verify_batches(batches: Batches) -> Batches:
        for batch in batches:
            shingle_sets = zip(
                *(
                    map(minhash.shingles, batch[f"text_{side}"].to_pylist())
                    for side in "ab"
                )
            )
            is_similar = [
                minhash.similar(len(left) + len(right), len(left ^ right))
                for left, right in shingle_sets
            ]
            yield batch.select(["a", "b"]).filter(is_similar)

    return map_batches(
        _join_pair_values(pairs, candidate_texts, "text"),
        verify_batches,
        "a long, b long",
    )


def _join_pair_values(pairs: DataFrame, lookup_df: DataFrame, column: str) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(
            lookup_df.selectExpr(f"doc_id AS {side}", f"{column} AS {column}_{side}"),
            side,
        )
    return pairs


def _find_large_bucket_links(
    large_buckets: DataFrame,
    sketches: DataFrame,
    candidate_texts: DataFrame,
    minhash: MinHash,
    tile_features: int,
) -> DataFrame:
    """Return verified links between distinct groups that still share a large bucket."""
    mixed_buckets = (
        large_buckets.groupBy("bucket")
        .agg(*aliased_columns(is_mixed="min(group) != max(group)"))
        .filter("is_mixed")
    )
    unresolved_docs = stored(
        attach(large_buckets, mixed_buckets, "bucket")
        .select("doc_id", "group")
        .distinct()
    )
    if unresolved_docs.isEmpty():
        return unresolved_docs.toDF("a", "b")
    profiles = build_shingle_profiles(
        checkpoint_and_cleanup(
            candidate_texts.join(unresolved_docs, "doc_id", "left_semi")
        ),
        minhash,
    )
    profiles = checkpoint_and_cleanup(
        profiles.join(unresolved_docs, "doc_id").join(
            sketches.drop("digest", "version"), "doc_id"
        )
    )
    members = split_buckets_by_features(profiles.drop("signature"), minhash)
    tiled_pairs = find_links_tiled(
        members.filter(f"size > {MAX_SMALL_BUCKET_SIZE}"),
        profiles,
        minhash,
        tile_features,
    )
    pairs = checkpoint_and_cleanup(
        _prune_candidate_pairs(_small_bucket_pairs(members, "group"), profiles, minhash)
        .union(tiled_pairs)
        .distinct()
    )
    links = _join_pair_values(
        _verify_candidate_pairs(pairs, candidate_texts, minhash),
        unresolved_docs,
        "group",
    )
    return links.selectExpr("group_a AS a", "group_b AS b")
