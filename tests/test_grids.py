"""Tests for layout detection and unpivoting on hand-built grids, and for invariance to band and stack size."""

import random

import pytest

from gridharvest.operators.cascade import CandidateTables, select_tables
from gridharvest.operators.grids import build_grids, get_grid_layouts
from gridharvest.operators.stitching import continued_tables
from gridharvest.operators.table_checks import checked_totals, extract_values_with_year
from gridharvest.operators.table_matching import find_matching_tables
from gridharvest.operators.unpivot import unpivot
from gridharvest.plans.equivalent_sql import equivalent_sql
from gridharvest.sources.tables import GRID_KEY, read_table
from gridharvest.workspace import stored
from tests.support import (
    assert_same_rows,
    create_df,
    make_raw_cells,
    open_duckdb,
    to_sorted_tuples,
    write_input_tables,
)

VALUE_COLUMNS = (
    "kpi",
    "unit",
    "value_num",
    "value_text",
    "scope_boundary",
    "cell_note",
)


def build_grid_layout(spark, rows, **cell_kwargs):
    return build_grids(
        create_df(spark, "raw_cells", make_raw_cells(rows, **cell_kwargs))
    )


def test_year_row_ends_header_and_is_treated_as_data(spark):
    grids = build_grid_layout(
        spark,
        [
            ["", "GHG emissions", "", ""],
            ["in t CO2e", "2024", "2023", ""],
            ["Scope 1", "1,234", "1.100,5", ""],
            ["Scope 2 (market-based)", "89 market-based", "n/a", ""],
            ["", "", "", ""],
            ["Share (%)", "12,5 %", "–", ""],
        ],
    )
    assert to_sorted_tuples(
        grids, "header_rows", "labels", "kpi_col", "kpi_score", "row_ids"
    ) == [(1, ["column_1", "GHG emissions", "column_3"], 0, 4, [0, 1, 2, 3, 5])]
    assert_same_rows(
        unpivot(grids).select(*VALUE_COLUMNS),
        [
            ("in t CO2e", "", 2024.0, None, "GHG emissions", None),
            ("in t CO2e", "", 2023.0, None, "column_3", None),
            ("Scope 1", "", 1234.0, None, "GHG emissions", None),
            ("Scope 1", "", 1100.5, None, "column_3", None),
            ("Scope 2", "market-based", 89.0, None, "market-based", None),
            ("Scope 2", "market-based", None, "n/a", "column_3", "n/a"),
            ("Share", "%", 12.5, None, "GHG emissions", None),
            ("Share", "%", None, "–", "column_3", "–"),
        ],
    )


@pytest.mark.parametrize(
    "first_row", [0, -3, 2045], ids=["usual", "negative", "across bands"]
)
def test_header_defaults_to_five_rows_when_no_row_has_two_numbers(spark, first_row):
    rows = [
        ["Water", "m3"],
        ["Total", "10"],
        ["Reused", "4"],
        ["Total", "3"],
        ["Losses", "1"],
        ["Dry", "2"],
        ["Other", "0,5"],
    ]
    assert to_sorted_tuples(
        unpivot(build_grid_layout(spark, rows, first_row=first_row)),
        "row_no",
        "kpi",
        "value_num",
        "scope_boundary",
    ) == [
        (5, "Dry", 2.0, "m3 10 4 3 1"),
        (6, "Other", 0.5, "m3 10 4 3 1"),
    ]


def test_single_column_is_used_as_both_kpi_name_and_value(spark):
    lines = [
        "Report",
        "Energy",
        "2024",
        "GWh",
        "Total",
        "Renewable 45 % of 100 %",
        "Own generation",
    ]
    scope = "Report Energy 2024 GWh Total"
    assert to_sorted_tuples(
        unpivot(build_grid_layout(spark, [[line] for line in lines])), *VALUE_COLUMNS
    ) == [
        ("Own generation", "", None, "Own generation", scope, "Own generation"),
        ("Renewable 45 % of 100 %", "Renewable % of 100 %", 45.0, None, scope, None),
    ]


def test_column_without_body_cells_is_not_selected_as_kpi_column(spark):
    assert to_sorted_tuples(
        build_grid_layout(spark, [["Only a heading", "A", "A"], ["", "1", "2"]]),
        "kpi_col",
        "kpi_score",
    ) == [(1, 0)]


@pytest.fixture(scope="module")
def in_thin_bands(spark, landed):
    grids = stored(
        build_grids(read_table(spark, landed, "raw_cells").repartition(7), band_rows=4)
    )
    assert grids.count() > 2 * get_grid_layouts(grids).count()
    return grids


@pytest.mark.parametrize(
    ("operator", "statement"),
    [
        (lambda grids: unpivot(grids, *GRID_KEY), "unpivot_grids"),
        (lambda grids: extract_values_with_year(grids, *GRID_KEY), "dated_kpi_values"),
        (checked_totals, "check_total_rows"),
    ],
)
def test_operators_match_sql_with_small_bands(in_thin_bands, duck, operator, statement):
    assert_same_rows(
        operator(in_thin_bands), duck.execute(equivalent_sql(statement)).fetchall()
    )


def test_table_matching_handles_multi_band_grids(spark, landed, in_thin_bands, duck):
    matches = find_matching_tables(
        in_thin_bands, read_table(spark, landed, "report_files")
    )
    assert_same_rows(
        matches, duck.execute(equivalent_sql("match_tables_across_years")).fetchall()
    )


def test_continued_tables_are_stitched_across_stacks(spark, tmp_path):
    rng, page, cells = random.Random(2), 0, []
    for table_idx in sorted(rng.sample(range(-20, 180), 150)):
        page += rng.choice([1] * 12 + [0, 2])
        rows = [[rng.choice("AAAAAAAAAB"), "x", "y"]] + [
            ["Row", "1", "2"]
        ] * rng.randint(0, 4)
        cells += make_raw_cells(rows, table_idx=table_idx, source_page=str(page))
    input_dir = write_input_tables(tmp_path, raw_cells=cells)
    expected = (
        open_duckdb(input_dir)
        .execute(equivalent_sql("stitch_continued_tables"))
        .fetchall()
    )
    assert_same_rows(
        continued_tables(
            build_grids(read_table(spark, input_dir, "raw_cells")), stack_tables=4
        ),
        expected,
    )
