"""Test `BisectorTournament` and k-means against a reference that uses arbitrary-precision Python integers."""

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridharvest.llm.bisectors import BisectorTournament
from gridharvest.llm.clustering import cluster_vectors
from gridharvest.llm.top_k import quantise_embeddings
from tests.llm.support import with_clashes, with_duplicate_and_null_id_rows
from tests.support import assert_same_rows, to_sorted_tuples

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def find_nearest_centroid(
    vector: list[int], centroids: list[list[int]]
) -> tuple[int, int]:
    return min(
        (sum((x - c) ** 2 for x, c in zip(vector, centroid)), n)
        for n, centroid in enumerate(centroids)
    )


def reference_clusters(
    rows: list[tuple], k: int, rounds: int, seed: int
) -> list[tuple]:
    def null_on_overflow(value: int) -> int | None:
        return value if value < 2**63 else None

    sorted_by_hash = sorted(
        (sha256(f"{seed}:{vec_id}".encode()).hexdigest(), vector)
        for vec_id, vector in rows
    )
    centroids = [vector for _, vector in sorted_by_hash[:k]]
    for _ in range(rounds):
        clusters = [
            [v for _, v in rows if find_nearest_centroid(v, centroids)[1] == n]
            for n in range(len(centroids))
        ]
        centroids = [
            [sum(xs) // len(members) for xs in zip(*members)] or previous
            for members, previous in zip(clusters, centroids)
        ]
    assignments = [find_nearest_centroid(vector, centroids) for _, vector in rows]
    return [
        (
            vec_id,
            cluster,
            null_on_overflow(distance),
            null_on_overflow(
                sum(
                    other_distance
                    for other_distance, other_cluster in assignments
                    if other_cluster == cluster
                )
            ),
            null_on_overflow(sum(other_distance for other_distance, _ in assignments)),
            sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest(),
        )
        for (vec_id, _), (distance, cluster) in zip(rows, assignments)
    ]


def points(size: int):
    return st.lists(
        st.lists(st.integers(-size, size - 1), min_size=3, max_size=3),
        min_size=1,
        max_size=12,
    )


@settings(max_examples=300, deadline=None, database=None)
@given(*[st.sampled_from([2, 300, 2**29, 2**31, 2**63]).flatmap(points)] * 2)
def test_tournament_selects_first_nearest_centroid_at_any_magnitude(vectors, centroids):
    tournament = BisectorTournament(np.array(centroids, np.int64))
    matrix = np.array(vectors, np.int64)
    assignments = tournament.winners(matrix)
    assert [*zip(tournament.distances(matrix, assignments), assignments)] == [
        find_nearest_centroid(vector, centroids) for vector in vectors
    ]


@pytest.mark.parametrize(
    ("size", "n_rows", "k"), [(2, 150, 12), (500, 150, 5), (2**62, 20, 3), (9, 3, 40)]
)
def test_clusters_match_reference_k_means(spark, size, n_rows, k):
    rng = random.Random(size)
    skewed_rows = [(1000 + n, [1, -1, 0]) for n in range(n_rows // 2)]
    rows = with_duplicate_and_null_id_rows(
        [(n, [rng.randint(-size, size) for _ in range(3)]) for n in range(-2, n_rows)]
        + skewed_rows
    )
    rows.append((0, [-1, -1, -1]))
    invalid_rows = [
        (900, None),
        (901, []),
        (902, [1, 2]),
        (903, [1, None, 2]),
        (904, [1, 2, 3, 4]),
    ]
    vectors = with_clashes(
        spark.createDataFrame(rows + invalid_rows, VECTORS_SCHEMA)
    ).selectExpr("*", "1 AS cluster")
    expected = reference_clusters(
        [row for row in rows if row[0] is not None], k, rounds=3, seed=7
    )
    assert_same_rows(
        cluster_vectors(vectors, dimensions=3, k=k, rounds=3, seed=7), expected
    )


def test_skips_invalid_embeddings_and_rejects_oversized_k(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, [float("nan"), 0.0]),
        (3, [float("-inf"), 0.0]),
        (4, [None, 0.0]),
        (5, None),
    ]
    vectors = quantise_embeddings(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    )
    assert to_sorted_tuples(cluster_vectors(vectors, 2, k=4, rounds=2)) == [
        (1, 0, 0, 0, 0, sha256(b"128,-1").hexdigest())
    ]
    assert cluster_vectors(vectors, 3, k=4, rounds=2).collect() == []
    with pytest.raises(ValueError, match="bisectors"):
        cluster_vectors(vectors, 768, k=100_000, rounds=1)
