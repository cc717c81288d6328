"""Streaming data quality checks that run while published rows are being loaded."""

from pyspark.sql import DataFrame

from gridharvest.functions.expressions import aliased_columns
from gridharvest.functions.text import fill_nulls_with_empty
from gridharvest.streaming.live_table import LiveTable


def live_row_counts(published: DataFrame, folder: str) -> LiveTable:
    """Maintain the distinct row count and latest publication time per year and category."""
    key_columns = ["year", "category"]
    counts = (
        published.selectExpr(
            "row_id", "published_at", *fill_nulls_with_empty(*key_columns)
        )
        .dropDuplicates(["row_id"])
        .groupBy(*key_columns)
        .agg(*aliased_columns(n_rows="count(*)", last_published_at="max(published_at)"))
    )
    return LiveTable(counts, folder, key_columns)


def live_duplicate_alerts(published: DataFrame, folder: str) -> LiveTable:
    """Emit an alert for each KPI name that appears more than once for the same year in a publication.

    Each row is unpivoted into a row ID record and a scope record. These are deduplicated before counting, so the
    aggregation state stays at three values per key regardless of the number of rows and scopes.
    """
    key_columns = ["issuer_id", "published_at", "year", "kpi"]
    alerts = (
        published.selectExpr(
            "issuer_id",
            "published_at",
            "row_id",
            *fill_nulls_with_empty("year", "kpi", "scope_boundary")
        )
        .selectExpr(
            *key_columns,
            "stack(2, row_id, NULL, NULL, scope_boundary) AS (row_id, scope_boundary)"
        )
        .dropDuplicates()
        .groupBy(*key_columns)
        .agg(
            *aliased_columns(
                n_rows="count(row_id)",
                n_scopes="count(scope_boundary)",
                first_row_id="min(row_id)",
            )
        )
        .filter("n_rows > 1")
    )
    return LiveTable(alerts, folder, key_columns)
