"""Tests for the CSV publishing steps, from reading overview documents to formatting units."""

from itertools import product

from gridharvest.functions import text
from gridharvest.plans.run import ExtractionRun
from gridharvest.session import overridden
from tests.support import create_df, shuffles, to_sorted_tuples, write_input_tables


def test_extending_manifest_shuffles_only_overview_pages(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "input",
        report_files=[
            ("a.pdf", 1, "2023", "report", "o.pdf"),
            ("o.pdf", 1, "2023", "overview"),
        ],
        topic_spec=[("water", "E", "Water", "", ["water"])],
        page_text=[
            ("o.pdf", 1, "Water: see page 7"),
            *(("a.pdf", n, "Water: see page 9") for n in range(5000)),
        ],
    )
    with shuffles(spark, tmp_path) as metrics, overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1500"}
    ):
        assert to_sorted_tuples(
            ExtractionRun(spark, input_dir).manifest, "pdf_path", "pages"
        ) == [("a.pdf", "7")]
    assert metrics.records < 100


def test_join_distinct_columns_matches_join_distinct_on_array(spark):
    df = create_df(
        spark,
        "a string, b string, c string",
        list(product([None, "", "t", "kg", "%"], repeat=3)),
    )
    results = to_sorted_tuples(
        df,
        text.join_distinct_columns(["a", "b", "c"], "; "),
        text.join_distinct("array(a, b, c)", "; "),
    )
    assert len(results) == 125 and all(
        from_columns == from_array for from_columns, from_array in results
    )
