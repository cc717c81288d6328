"""Tests for parsing whitespace-delimited tables from page text, checked against hand-computed values."""

import pytest

from gridharvest.operators.grids import build_grids
from gridharvest.operators.text_tables import explode_rows_to_cells
from gridharvest.plans.pages import unpivot_text_columns
from tests.support import create_df, to_sorted_tuples, write_input_tables

# Case name -> (page text, expected rows as (table number, KPI name, column label, numeric value)).
PAGE_CASES = {
    "blank corner": (
        "North  South\nWells  10  20",
        [(1, "Wells", "North", 10), (1, "Wells", "South", 20)],
    ),
    "two tables": (
        "Water  North  South\r\nWells  1  2\r\n\r\nWaste  2024  2023\r\nScrap  3  4\r\nSome prose.\r\nA stray  5",
        [
            (1, "Wells", "North", 1),
            (1, "Wells", "South", 2),
            (2, "Scrap", "2023", 4),
            (2, "Scrap", "2024", 3),
        ],
    ),
    "two columns": (
        "Source  Volume\nWells  10\nRain  20\nMains  30",
        [
            (1, "Mains", "Volume", 30),
            (1, "Rain", "Volume", 20),
            (1, "Wells", "Volume", 10),
        ],
    ),
    "empty cell in aligned columns": (
        "         North   South\nDeep wells  10      20\nRain                30",
        [
            (1, "Deep wells", "North", 10),
            (1, "Deep wells", "South", 20),
            (1, "Rain", "South", 30),
        ],
    ),
    "empty cells between equal gaps": (
        "Source  North  South\nDeep wells  10  20\nRain    30\nWater from the town's mains  40  ",
        [
            (1, "Deep wells", "North", 10),
            (1, "Deep wells", "South", 20),
            (1, "Rain", "South", 30),
            (1, "Water from the town's mains", "North", 40),
        ],
    ),
    "header of two lines": (
        "Source  Scope 1  Scope 2\n(m3)  (m3)\nWells  1 000  n/a",
        [(1, "Wells", "Scope 1", 1000), (1, "Wells", "Scope 2", None)],
    ),
    "no header": (
        "Wells  10\nRain  20",
        [(1, "Rain", "column_2", 20), (1, "Wells", "column_2", 10)],
    ),
    "no text": (None, []),
}


@pytest.fixture(scope="module")
def values(spark, tmp_path_factory):
    pages = [(name, 1, text) for name, (text, _) in PAGE_CASES.items()]
    result_df = unpivot_text_columns(
        spark, write_input_tables(tmp_path_factory.mktemp("pages"), page_text=pages * 2)
    )
    return to_sorted_tuples(
        result_df, "doc", "table_no", "kpi", "scope_boundary", "value_num"
    )


@pytest.mark.parametrize("name", PAGE_CASES)
def test_values_are_assigned_to_correct_table_and_column(values, name):
    assert sorted(row[1:] for row in values if row[0] == name) == PAGE_CASES[name][1]


def test_ragged_rows_are_padded_into_one_grid(spark):
    rows = [("a.pdf", 7, 0, ["Heading"]), ("a.pdf", 7, 1, ["Wells", "1", "2"])]
    cells_df = explode_rows_to_cells(
        create_df(
            spark, "doc string, page_no bigint, row_no int, cells array<string>", rows
        ),
        "stream",
    )
    expected = [("7", "stream", [["Heading", "", ""], ["Wells", "1", "2"]])]
    assert (
        to_sorted_tuples(build_grids(cells_df), "page_block", "engine", "rows")
        == expected
    )
