"""Tests for upserts into persisted tables: KeyedTable, the fact table, the history and the quarantine outputs."""

import pyarrow.parquet as pq
import pytest

from gridharvest.operators.facts import FACT_KEY
from gridharvest.plans.equivalent_sql import equivalent_sql
from gridharvest.plans.history import (
    import_published_kpis,
    merge_publications,
    refresh_published_years,
)
from gridharvest.plans.manifest import lint_manifest
from gridharvest.sinks.keyed_table import KeyedTable
from gridharvest.sources.tables import read_table
from tests.support import (
    LANDED_AT,
    assert_same_rows,
    create_df,
    make_raw_cells,
    shuffles,
    to_sorted_tuples,
    write_input_tables,
)


def test_replace_upserts_or_deletes_only_the_given_keys(spark, tmp_path):
    def make_df(*rows):
        return create_df(spark, "k string, v int", list(rows))

    table = KeyedTable(spark, str(tmp_path), ["k"], merged_at_once=2)
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()

    table.replace(make_df(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    snapshot_df = table.read()
    table.replace(make_df(("a", 5)), cleared=make_df(("a",), ("b",)))
    assert to_sorted_tuples(table.read()) == [("a", 5), ("c", 4)]
    assert snapshot_df.count() == 4

    table.replace(make_df(("b", 6), ("d", 7)))
    for _ in range(2):
        table.replace(make_df(("d", 8)), version=3)
    # This tombstone is compacted only with the next change, and must still mask the key's older row.
    table.replace(make_df(), cleared=make_df(("c",)))
    table.replace(make_df(("e", 9)))
    assert sorted(directory.name for directory in tmp_path.glob("merged-*")) == [
        "merged-1",
        "merged-3",
        "merged-5",
    ]
    (tmp_path / "change-6").mkdir()
    (tmp_path / "change-6" / "part-0.parquet").write_text("half written")
    reopened_df = KeyedTable(spark, str(tmp_path), ["k"], merged_at_once=2).read()
    assert to_sorted_tuples(reopened_df) == [("a", 5), ("b", 6), ("d", 8), ("e", 9)]
    assert {path.split("/")[-2] for path in reopened_df.inputFiles()} == {
        "merged-3",
        "merged-5",
    }


def test_fact_upsert_is_order_independent_and_idempotent(spark, landed, duck, tmp_path):
    published_df = read_table(spark, landed, "published_kpis")
    table = KeyedTable(spark, str(tmp_path), FACT_KEY)
    for batch_filter in ("row_id % 2 = 0", "row_id % 2 = 1", "row_id % 3 = 0"):
        merge_publications(table, published_df.filter(batch_filter))
    assert_same_rows(
        table.read(), duck.execute(equivalent_sql("upsert_kpi_facts")).fetchall()
    )


def test_history_refresh_is_idempotent(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "in",
        manifest=[(1, "2022", "a.pdf", "1")],
        report_files=[("a.pdf", 7, "2022", "report")],
        raw_cells=make_raw_cells([["", "A", "B"], ["Wells", "1", "2"]]),
        published_kpis=[
            {"row_id": n, "issuer_id": 7, "year": str(n), "published_at": LANDED_AT}
            for n in (2021, 2022)
        ],
    )
    history_dir = str(tmp_path / "history")
    assert to_sorted_tuples(refresh_published_years(spark, input_dir, history_dir)) == [
        (7, "2021", 1, 1, "kept"),
        (7, "2022", 1, 2, "replaced"),
    ]
    assert to_sorted_tuples(refresh_published_years(spark, input_dir, history_dir)) == [
        (7, "2021", 1, 1, "kept"),
        (7, "2022", 2, 2, "replaced"),
    ]


def read_valid_and_quarantined(table_dir) -> list[list[dict]]:
    return [
        pq.read_table(table_dir / f"verdict={verdict}").to_pylist()
        for verdict in ("sound", "quarantine")
    ]


def test_quarantined_published_rows_preserve_original_text(spark, landed, tmp_path):
    import_published_kpis(spark, landed, str(tmp_path))
    valid_rows, quarantined_rows = read_valid_and_quarantined(
        tmp_path / "imported_kpis"
    )
    assert ("BAD_YEAR", "2010\n") in {
        (row["status"], row["original"]["year"]) for row in quarantined_rows
    }
    assert {row["status"] for row in valid_rows} == {"LOADED"}


def test_each_manifest_row_is_either_valid_or_quarantined(
    spark, landed, duck, tmp_path
):
    (tmp_path / "unrelated.txt").write_text("stays")
    lint_manifest(spark, landed, str(tmp_path))
    valid_rows, quarantined_rows = read_valid_and_quarantined(
        tmp_path / "checked_manifest"
    )
    assert not any(row["problems"] for row in valid_rows) and all(
        row["problems"] for row in quarantined_rows
    )
    positions = duck.execute(
        "SELECT manifest_pos FROM manifest ORDER BY ALL"
    ).fetchall()
    assert (
        sorted((row["manifest_pos"],) for row in valid_rows + quarantined_rows)
        == positions
    )
    assert (tmp_path / "unrelated.txt").exists()


def test_read_does_not_shuffle_rows_of_latest_change(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["k"])
    table.replace(spark.range(10).selectExpr("id AS k", "-1L AS v"))
    table.replace(spark.range(5000).selectExpr("id % 5 AS k", "id AS v"))
    with shuffles(spark, tmp_path) as shuffle_metrics:
        assert_same_rows(
            table.read(),
            [(v % 5, v) for v in range(5000)] + [(k, -1) for k in range(5, 10)],
        )
    assert shuffle_metrics.records < 100
