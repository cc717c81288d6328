"""Tests for input staging and per-document row counts in batched extraction."""

from gridharvest.operators.quality import compute_document_totals
from gridharvest.plans.resumable import extract_in_batches
from tests.support import (
    create_df,
    make_raw_cells,
    to_sorted_tuples,
    write_input_tables,
)


def test_staged_input_keeps_all_cells_and_prunes_unused_columns(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "input",
        manifest=[(1, "2024", "a.pdf", "1")],
        report_files=[("a.pdf", 1, "2024", "report")],
        raw_cells=make_raw_cells([["", "A", "B"], ["Wells", "1", "2"]]),
    )
    assert (
        extract_in_batches(spark, input_dir, str(tmp_path / "output"), stop_after=0)
        == []
    )
    staged_df = spark.read.parquet(str(tmp_path / "output" / "raw_cells-0"))
    assert staged_df.count() == 6 and "landed_at" not in staged_df.columns


def test_document_totals_are_computed_without_expand_node(spark, capsys):
    schema = "doc string, manifest_pos bigint, block_pos int, table_no int, kpi string, value_num double"
    rows = [("a", 1, 1, 1, "x", 1.0)] * 2 + [
        ("a", 1, 1, 2, "x"),
        ("a", 2, 1, 1, "X", 0.0),
        ("b", None, 1, 1),
        (None,),
    ]
    totals = compute_document_totals(create_df(spark, schema, rows))
    totals.explain()
    assert "Expand" not in capsys.readouterr().out
    assert to_sorted_tuples(totals) == [
        ("a", 4, 3, 3, 2),
        ("b", 1, 0, 0, 0),
        (None, 1, 0, 0, 0),
    ]
