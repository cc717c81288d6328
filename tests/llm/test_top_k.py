"""Tests for block-max top-k search, compared with brute-force scoring."""

import random

import numpy as np
import pyarrow as pa

from gridharvest.llm.block_max import BLOCK_ROWS, BlockMaxIndex
from gridharvest.llm.top_k import VectorIndex, quantise_embeddings, search_top_k
from tests.llm.support import with_clashes, with_duplicate_and_null_id_rows
from tests.support import assert_same_rows, to_sorted_tuples

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        dot_products = {
            vec_id: sum(a * (b or 0) for a, b in zip(query, vector))
            for vec_id, vector in rows
        }
        scores = {
            vec_id: max(-(2**63), min(score, 2**63 - 1))
            for vec_id, score in dot_products.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def test_sharded_search_is_exact_with_ties_duplicates_and_edge_case_vectors(spark):
    rng = random.Random(1)
    vectors = [[2**40] * 4, [2**20 + 1] * 4, [0] * 4, [], [5], *[[1, 1, 1, 1]] * 70]
    vectors += [[rng.randint(-3, 3) for _ in range(4)] for _ in range(140)]
    rows = list(
        enumerate(
            [*vectors, [2**40, 1], [2**20 + 1, 3], [9, None, 9], [1, 2, 3, 4, 5, 6]]
        )
    )
    queries = rows[:7] + rows[80:100]
    input_dfs = (
        spark.createDataFrame(
            [*with_duplicate_and_null_id_rows(records), (999, None)], SCHEMA
        )
        for records in (queries, rows)
    )
    result_df = search_top_k(
        *map(with_clashes, input_dfs), k=5, shard_terms=200, group_terms=40
    )
    assert_same_rows(result_df, brute_force_top_k(queries, rows, 5))


def test_search_handles_fewer_than_k_rows_and_empty_input(spark):
    vectors_df = spark.createDataFrame([(1, [1]), (2, [-2])], SCHEMA)
    assert to_sorted_tuples(search_top_k(vectors_df, vectors_df, 5)) == [
        (1, 1, 2, -2),
        (2, 1, 1, -2),
    ]
    assert (
        search_top_k(vectors_df, vectors_df.limit(0), 5).collect()
        == search_top_k(vectors_df.limit(0), vectors_df, 5).collect()
        == []
    )


def test_quantisation_rounds_down_and_drops_invalid_embeddings(spark):
    embeddings = [[0.5, -0.001], None, [1.0, None], [float("nan")], [float("-inf")], []]
    embeddings_df = spark.createDataFrame(
        list(enumerate(embeddings)), "vec_id bigint, embedding array<float>"
    )
    assert to_sorted_tuples(quantise_embeddings(embeddings_df)) == [
        (0, [128, -1]),
        (5, []),
    ]


def test_search_prunes_most_blocks_of_sparse_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.integers(1, 100, (8000, 200)) * (rng.random((8000, 200)) < 0.02)
    index = BlockMaxIndex(np.arange(8000), vectors)
    (ids, _), blocks_scored = index.search(
        vectors[0], k=5, own_id=-1, best=np.zeros((2, 0), np.int64)
    )
    assert ids.tolist() == np.argsort(-vectors @ vectors[0], kind="stable")[:5].tolist()
    assert blocks_scored < 0.1 * 8000 / BLOCK_ROWS


def test_search_prunes_most_blocks_of_clustered_vectors_and_shuffles_only_queries(
    spark,
):
    rng = np.random.default_rng(2)
    centroids = rng.integers(-60, 60, (50, 32))
    vectors = centroids[rng.integers(50, size=12_000)] + rng.integers(
        -6, 7, (12_000, 32)
    )
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(12_000), "vector": vectors.tolist()})
    )
    result_df = VectorIndex(vectors_df, shard_terms=20_000).search(
        vectors_df.filter("vec_id % 50 = 0"), k=5
    )
    expected = []
    for query_id in range(0, 12_000, 50):
        scores = vectors @ vectors[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:6].tolist()
            if vec_id != query_id
        ][:5]
        expected += [
            (query_id, rank, vec_id, int(scores[vec_id]))
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    results = result_df.collect()
    assert_same_rows([row[:4] for row in results], expected)
    assert np.mean([row.blocks_scored for row in results]) < 0.1 * 12_000 / BLOCK_ROWS
    assert spark.read.parquet(*result_df.inputFiles()).count() == 240


def test_duplicate_ids_keep_smallest_vector(spark):
    vectors_df = spark.createDataFrame([(1, [1]), (2, [7]), (2, [3])], SCHEMA)
    assert to_sorted_tuples(search_top_k(vectors_df, vectors_df, 5)) == [
        (1, 1, 2, 3),
        (2, 1, 1, 3),
    ]
