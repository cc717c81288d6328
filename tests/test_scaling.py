"""Tests for the query plans and fallbacks that affect scalability on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from gridharvest.operators import facts
from gridharvest.operators.cascade import (
    CandidateTables,
    select_tables,
    build_fallback_tables,
)
from gridharvest.operators.dataset import build_kpi_rows
from gridharvest.operators.grids import build_grids
from gridharvest.operators.manifest import work_list
from gridharvest.operators.scaling import (
    attach,
    build_range_predicates,
    with_global_row_number,
)
from gridharvest.operators.topics import Topics, match_page_topics
from gridharvest.plans import figures, grids, pages
from gridharvest.plans.equivalent_sql import equivalent_sql
from gridharvest.plans.run import ExtractionRun
from gridharvest.session import overridden, tune_session
from gridharvest.sources.tables import read_table
from gridharvest.workspace import new_temp_path, get_shared_folder
from tests.support import (
    assert_same_rows,
    create_df,
    make_raw_cells,
    to_sorted_tuples,
    write_input_tables,
)

SEVEN_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
}


def get_query_plan(df, capsys) -> str:
    capsys.readouterr()
    with overridden(
        df.sparkSession,
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "200",
        },
    ):
        df.explain()
    return capsys.readouterr().out


def test_unpivot_uses_one_scan_and_one_shuffle(spark, landed, capsys):
    plan = get_query_plan(grids.unpivot_grids(spark, landed), capsys)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "landed_at" not in plan
    assert plan.count("regexp_extract(") == 1, "no filter should repeat the parsing"


def test_extraction_plan_has_no_python_udf_single_partition_or_cross_join(
    spark, landed, capsys
):
    plan = get_query_plan(ExtractionRun(spark, landed).dataset, capsys)
    assert not re.search(
        "Python|InArrow|InPandas|SinglePartition|Cartesian|NestedLoop", plan
    )


@pytest.fixture(scope="module")
def long_run(spark, tmp_path_factory) -> ExtractionRun:
    """Return a run with 1,200 manifest rows, one with a mistyped range. Each document also has an unlisted block."""
    docs = [f"{i}.pdf" for i in range(1200)]
    table = [["", "A", "B"], ["Wells", "1", "2"]]
    input_dir = write_input_tables(
        tmp_path_factory.mktemp("long"),
        manifest=[
            (i, "2024", doc, "1" if i else "3-20232024") for i, doc in enumerate(docs)
        ],
        report_files=[(doc, 1, "2024", "report") for doc in docs],
        raw_cells=[
            cell
            for doc in docs
            for block in "12"
            for cell in make_raw_cells(table, doc, block)
        ],
        page_text=[
            (doc, page_no, "line\n" * 6) for doc in docs for page_no in (2, 3, 700)
        ],
    )
    return ExtractionRun(spark, input_dir)


def test_unlisted_blocks_are_filtered_before_shuffle(spark, long_run, capsys):
    assert to_sorted_tuples(long_run.grids.groupBy("page_block").count()) == [
        ("1", 1199)
    ]
    pre_shuffle_plan = get_query_plan(long_run.grids, capsys).rpartition(
        "Exchange hashpartitioning"
    )[2]
    assert re.search("BroadcastHashJoin .*LeftSemi", pre_shuffle_plan)
    with overridden(spark, NO_BROADCAST_CONF):
        assert "might_contain" in get_query_plan(long_run.grids, capsys)


def test_fallback_shuffles_only_pages_of_blocks_without_grids(spark, long_run, capsys):
    tables = build_fallback_tables(
        long_run.blocks, long_run.candidates.of_parsers, long_run.page_text
    )
    assert to_sorted_tuples(tables, "doc", "source_page") == [
        ("0.pdf", "3"),
        ("0.pdf", "700"),
    ]
    _, pre_shuffle_plan = get_query_plan(tables, capsys).split(
        "Exchange hashpartitioning"
    )
    assert "BroadcastHashJoin" in pre_shuffle_plan
    with overridden(spark, NO_BROADCAST_CONF):
        filtered_df = build_fallback_tables(
            long_run.blocks, long_run.candidates.of_parsers, long_run.page_text
        )
        assert (
            "might_contain" in get_query_plan(filtered_df, capsys)
            and filtered_df.count() == 2
        )


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["short manifest", "long manifest"]
)
def test_bucketed_grids_join_blocks_without_extra_shuffle(
    spark, long_run, capsys, settings
):
    with overridden(spark, SEVEN_PARTITIONS_CONF | settings):
        tables = select_tables(
            long_run.blocks, CandidateTables(long_run.grids), long_run.page_text
        )
        assert tables.toArrow().num_rows == 1199 + 2
        plan_lines = (
            get_query_plan(tables, capsys)
            .partition("== Initial Plan ==")[0]
            .splitlines()
        )
    (scan_idx,) = (
        i for i, line in enumerate(plan_lines) if re.search(r"FileScan .*\brows#", line)
    )
    assert "Bucketed: true" in plan_lines[scan_idx]
    assert "Exchange" not in "".join(plan_lines[:scan_idx]).rpartition("Sort [")[2]
    bucket_files = [
        file for file in tables.inputFiles() if re.search(r"_[0-9]{5}\.", file)
    ]
    assert (
        7 < len(bucket_files) <= 7 + 2
    ), "each task should write to its own bucket only"


def test_wide_grid_is_split_into_bands_with_fewer_rows(spark):
    rows = [[f"{row_no} {col_no}" for col_no in range(200)] for row_no in range(8)]
    bands = to_sorted_tuples(
        build_grids(create_df(spark, "raw_cells", make_raw_cells(rows)), band_rows=8),
        "rows_before",
        "rows",
    )
    assert bands == [(start, rows[start : start + 2]) for start in range(0, 8, 2)]


def test_top_words_per_topic_are_limited_before_shuffle(spark, landed, capsys):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_query_plan(pages.suggest_topic_keywords(spark, landed), capsys),
    )


def test_fact_reports_prune_unused_columns(spark, landed, capsys):
    (read_schema,) = re.findall(
        "ReadSchema: .*",
        get_query_plan(figures.kpi_year_over_year(spark, landed), capsys),
    )
    assert not re.search("notes|source_page|pillar|category", read_schema)


def test_joining_aggregate_back_uses_skew_join_for_hot_key(spark, capsys):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with overridden(spark, skew_join_conf):
        joined_df = attach(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


@pytest.mark.parametrize(
    "rows_per_grid", [3, 6000], ids=["one long block", "one tall grid"]
)
def test_single_block_rows_are_distributed_across_partitions(spark, rows_per_grid):
    raw_cells = spark.range(18_000).selectExpr(
        "'a.pdf' AS doc",
        "'1' AS page_block",
        "'lattice' AS engine",
        f"int(id div {3 * rows_per_grid}) AS table_idx",
        "'1' AS source_page",
        f"int(id div 3 % {rows_per_grid}) AS row_idx",
        "int(id % 3) AS col_idx",
        "IF(id % 3 = 0, 'Site', string(id)) AS text",
    )
    blocks = work_list(
        create_df(spark, "manifest", [(1, "2024", "a.pdf", "1")]),
        create_df(spark, "report_files", [("a.pdf",)]),
    )
    with overridden(spark, SEVEN_PARTITIONS_CONF):
        candidates = CandidateTables(build_grids(raw_cells, band_rows=64))
        tables = select_tables(
            blocks, candidates, create_df(spark, "page_text", []), stack_tables=64
        )
        partition_sizes = dict(
            build_kpi_rows(tables).groupBy(spark_partition_id()).count().collect()
        ).values()
    assert sum(partition_sizes) == 2 * (6000 - 6000 // rows_per_grid)
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_row_numbers_are_consecutive_across_partitions(spark):
    with overridden(spark, SEVEN_PARTITIONS_CONF):
        numbered_df = with_global_row_number(
            spark.range(500).selectExpr("id * 37 % 500 AS x"), ["x"], "n", first=10
        )
    assert sorted(to_sorted_tuples(numbered_df)) == [(x, x + 10) for x in range(500)]


@pytest.mark.parametrize("n_rows", [0, 1, 2, 50])
def test_each_row_matches_exactly_one_range_predicate(spark, n_rows):
    df = spark.range(-1, n_rows - 1)
    match_count_expr = " + ".join(
        f"int({predicate})" for predicate in build_range_predicates(df, "id", 3)
    )
    assert to_sorted_tuples(df, match_count_expr) == [(1,)] * n_rows


def test_topic_catalogue_too_large_to_inline_gives_same_matches(spark, landed, duck):
    topic_spec = read_table(spark, landed, "topic_spec")
    documents = read_table(spark, landed, "report_files").select("doc")
    join_matcher = Topics(topic_spec, inline_rows=3)
    expected = duck.execute(equivalent_sql("match_topic_keywords")).fetchall()
    assert_same_rows(
        match_page_topics(read_table(spark, landed, "page_text"), join_matcher),
        expected,
    )
    assert_same_rows(
        join_matcher.for_each(documents), Topics(topic_spec).for_each(documents)
    )


def test_conversion_table_too_large_to_inline_gives_same_values(spark, landed, duck):
    current_df = facts.get_current_facts(read_table(spark, landed, "published_kpis"))
    converted_df = facts.convert_to_base_units(
        current_df, read_table(spark, landed, "unit_factors"), inline_rows=3
    )
    expected = duck.execute(equivalent_sql("convert_kpi_units")).fetchall()
    assert_same_rows(
        converted_df.select(
            *facts.FACT_KEY, "value_num", "status", "base_unit", "base_value"
        ),
        expected,
    )


def test_temp_paths_use_configured_checkpoint_dir(spark):
    assert new_temp_path(spark, "stage").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_tune_session_preserves_existing_settings(spark):
    with overridden(spark, {"spark.sql.files.openCostInBytes": "12345"}):
        assert (
            tune_session(spark).conf.get("spark.sql.files.openCostInBytes") == "12345"
        )
