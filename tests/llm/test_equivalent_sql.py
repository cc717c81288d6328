"""Test queries that have a SQL equivalent against DuckDB on the sample tables."""

import duckdb
import pytest

from gridharvest.llm import equivalent_sql, queries
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.near_duplicates: equivalent_sql.NEAR_DUPLICATES,
    queries.nearest_vectors: equivalent_sql.NEAREST_VECTORS,
    queries.warc_round_trip: equivalent_sql.WARC_ROUND_TRIP,
    queries.benchmark_contamination: equivalent_sql.BENCHMARK_CONTAMINATION,
    queries.filter_interactions: equivalent_sql.FILTER_INTERACTIONS,
    queries.centroid_clusters: equivalent_sql.CENTROID_CLUSTERS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_equivalent_sql(spark, test_data, query):
    folder = test_data / "sf0.001"
    conn = duckdb.connect()
    for table_name in ("documents", "embeddings", "pages", "benchmark", "labels"):
        conn.read_parquet(str(folder / f"{table_name}.parquet")).create_view(table_name)
    expected = conn.sql(SQL_BY_QUERY[query])
    actual = query(spark, str(folder))
    expected_types = [
        {"integer": "int", "varchar": "string"}.get(dtype.id, dtype.id)
        for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(actual, expected.fetchall())
