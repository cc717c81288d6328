"""Tests for the reason codes assigned to unextracted numbers, using hand-built examples."""

import pytest

from gridharvest.operators.grids import build_grids
from gridharvest.operators.lost_figures import find_unextracted_numbers
from tests.support import assert_same_rows, create_df, make_raw_cells

RULED_TABLE_ROWS = [
    ["Site", "2024", "Scope", "of"],
    ["", "100", "in", "t"],
    ["Wells", "1", "2", "12 %"],
    ["2030", "3", "", ""],
    ["", "4¹", "", "word"],
    ["Rain", "1.234.567", "1,5", ""],
    ["Lakes", "6", "7", "8"],
]


@pytest.mark.parametrize("band_rows", [2, 2048])
def test_unextracted_numbers_get_first_matching_reason(spark, band_rows):
    cells = [
        *(
            {**cell, "source_page": str(1 + cell["row_idx"] // 4)}
            for cell in make_raw_cells(RULED_TABLE_ROWS)
        ),
        *make_raw_cells([["2024", "Total"], ["9"]], table_idx=1),
        *make_raw_cells([["Displaced"], ["10"]], engine="stream"),
        *make_raw_cells([["Bare"], ["11"]], page_block="2"),
        *make_raw_cells([["Bare"], ["12"]], page_block="2", engine="stream"),
        *make_raw_cells([["Bare"], ["13"]], page_block="2", engine="other"),
        *make_raw_cells([["Passed over"], ["14"]], page_block="3"),
        *make_raw_cells(
            [[text] for text in [*"abcde", "15", "1.6.0"]],
            page_block="3",
            engine="stream",
        ),
        *make_raw_cells([["Unlisted"], ["17"]], page_block="4"),
    ]
    raw_cells = create_df(spark, "raw_cells", cells * 2)
    blocks = create_df(
        spark, "doc string, page_block string", [("a.pdf", block) for block in "1123"]
    )
    unextracted_df = find_unextracted_numbers(
        build_grids(raw_cells, band_rows), blocks, raw_cells
    )
    assert_same_rows(
        unextracted_df.select(
            "clean_text", "reason", "source_page", "row_idx", "col_idx"
        ),
        [
            ("100", "IN_HEADER", "1", 1, 1),
            ("2030", "AS_LABEL", "1", 3, 0),
            ("4", "NO_LABEL", "2", 4, 1),
            ("1.234.567", "UNREADABLE", "2", 5, 1),
            ("9", "NO_BODY", "1", 1, 0),
            ("11", "NO_BODY", "2", 1, 0),
            ("12", "NO_BODY", "2", 1, 0),
            ("1.6.0", "UNREADABLE", "3", 6, 0),
        ],
    )
