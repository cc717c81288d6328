"""k-means on integer vectors. Exact arithmetic makes the result independent of partitioning and task retries.

Each iteration is one scan. Every task assigns its vectors with a `BisectorTournament` and emits one partial sum per
centroid, so vectors are never shuffled and clusters can be any size. Only the centroids are collected to the driver.
"""

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, format_string, lit, sha2

from gridharvest.functions.expressions import aliased_columns
from gridharvest.llm.arrays import run_start_mask
from gridharvest.llm.bisectors import BisectorTournament, validate_normals_size
from gridharvest.llm.tasks import Batches, map_batches
from gridharvest.workspace import stored

_INT64_MAX = np.iinfo(np.int64).max


def cluster_vectors(
    vectors: DataFrame, dimensions: int, k: int, rounds: int, seed: int = 0
) -> DataFrame:
    """Cluster the integer arrays in `vector` and return these columns for each row:

        vec_id, cluster            the row id and the index of its nearest final centroid; ties go to the lowest index
        distance                   the squared distance to that centroid
        cluster_inertia, inertia   the sum of distances within the cluster, and across all clusters
        centroid_sha256            the digest of the centroid's comma-separated decimal components

    Rows are dropped if the id is null, or if the vector is null, contains a null or doesn't have `dimensions`
    components. Duplicate rows are all counted, other columns are ignored, and empty input gives empty output. With
    fewer than `k` rows there is one centroid per row. Distances and sums that overflow a bigint are null.
    """
    validate_normals_size(k, dimensions)
    valid_df = stored(filter_valid_vectors(vectors, dimensions))
    centroids = fit_centroids(valid_df, init_centroids(valid_df, k, seed), rounds)
    assignments = stored(assign_clusters(valid_df, centroids))

    total = "IF(count(distance) = count(*), sum(CAST(distance AS decimal(38))), NULL)"
    totals = dict(assignments.groupBy("cluster").agg(expr(total)).collect())
    inertias = [
        None if (total := totals.get(cluster, 0)) is None else int(total)
        for cluster in range(len(centroids))
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids.tolist()
    ]
    return assignments.select(
        "*",
        lit([*map(_long_or_none, inertias)])
        .cast("array<bigint>")[col("cluster")]
        .alias("cluster_inertia"),
        lit(None if None in inertias else _long_or_none(sum(inertias)))
        .cast("bigint")
        .alias("inertia"),
        lit(digests).cast("array<string>")[col("cluster")].alias("centroid_sha256"),
    )


def filter_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Select `vec_id` and `vector` from rows with a non-null id and exactly `dimensions` components, all non-null."""
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return typed_df.filter(
        f"vec_id IS NOT NULL AND size(vector) = {dimensions} AND forall(vector, x -> x IS NOT NULL)"
    )


def init_centroids(vectors: DataFrame, k: int, seed: int = 0) -> np.ndarray:
    """Return the first `k` vectors ordered by the SHA-256 of "<seed>:<vec_id>"."""
    sample_df = vectors.orderBy(
        sha2(format_string(f"{seed}:%s", "vec_id"), 256), "vector"
    ).limit(k)
    return np.array([row.vector for row in sample_df.collect()], np.int64)


def fit_centroids(vectors: DataFrame, centroids: np.ndarray, rounds: int) -> np.ndarray:
    """Update each centroid to its cluster's floored mean, up to `rounds` times. Empty clusters keep their centroid."""
    for _ in range(rounds if len(centroids) else 0):
        new_centroids = centroids.copy()
        for cluster, dim, total, size in _sum_by_cluster(vectors, centroids).collect():
            new_centroids[cluster, dim] = int(total) // size
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return centroids


def assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return `vec_id`, the nearest `cluster` and the squared `distance` to its centroid, without a shuffle."""

    def assign_batches(batches: Batches) -> Batches:
        tournament = None
        for batch in batches:
            tournament = tournament or BisectorTournament(centroids)
            matrix = _batch_to_matrix(batch, centroids)
            labels = tournament.winners(matrix)
            distances = tournament.distances(matrix, labels)
            if distances.dtype == object:
                distances = pa.array(map(_long_or_none, distances), pa.int64())
            yield pa.record_batch(
                [batch["vec_id"], labels, distances], ["vec_id", "cluster", "distance"]
            )

    return map_batches(
        vectors, assign_batches, "vec_id bigint, cluster int, distance bigint"
    )


def _sum_by_cluster(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return the sum (`total`) per non-empty `cluster` and dimension (`place`), along with the cluster's `size`."""

    def sum_partition(batches: Batches) -> Batches:
        tournament = BisectorTournament(centroids)
        totals = np.zeros(centroids.shape, object)
        sizes = np.zeros(len(centroids), np.int64)
        for batch in filter(len, batches):
            matrix = _batch_to_matrix(batch, centroids)
            labels = tournament.winners(matrix)
            order = np.argsort(labels)
            run_starts = np.flatnonzero(run_start_mask(labels[order]))
            totals[labels[order[run_starts]]] += np.add.reduceat(
                tournament.exact(matrix)[order], run_starts
            )
            sizes += np.bincount(labels, minlength=len(sizes))
        clusters, dims = np.nonzero(np.broadcast_to(sizes[:, None], totals.shape))
        columns = [
            clusters,
            dims,
            pa.array(totals[clusters, dims].tolist(), pa.decimal128(38)),
            sizes[clusters],
        ]
        yield pa.record_batch(columns, ["cluster", "place", "total", "size"])

    partial_sums = map_batches(
        vectors.select("vector"),
        sum_partition,
        "cluster long, place long, total decimal(38), size long",
    )
    return partial_sums.groupBy("cluster", "place").agg(
        *aliased_columns(total="sum(total)", size="sum(size)")
    )


def _batch_to_matrix(batch: pa.RecordBatch, centroids: np.ndarray) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(len(batch), centroids.shape[1])


def _long_or_none(number: int | None) -> int | None:
    return None if number is None or number > _INT64_MAX else number
