"""Fuzz tests comparing reports with their equivalent SQL on random input built from tokens the parsing rules use."""

import random

import pytest

from gridharvest.plans import cells, grids, manifest, pages
from gridharvest.plans.equivalent_sql import equivalent_sql
from tests.support import (
    assert_same_rows,
    make_raw_cells,
    open_duckdb,
    write_input_tables,
)

WHITESPACE_TOKENS = [
    " ",
    " ",
    "  ",
    "\t",
    "\n",
    "\x1f",
    "\x85",
    "\N{NO-BREAK SPACE}",
    "\N{OGHAM SPACE MARK}",
]
NUMERIC_TOKENS = [
    "1",
    "23",
    "456",
    "0",
    "2023",
    "1999",
    ",",
    ",",
    ".",
    ".",
    "-",
    "+",
    "\N{MINUS SIGN}",
]
WORD_TOKENS = [
    "(",
    ")",
    "(",
    ")",
    "a",
    "iv",
    "kg",
    "ü",
    "²",
    "†",
    ";",
    "%",
    "Total",
    "market-based",
    "location",
    "based",
]
PAGE_LIST_TOKENS = ["1", "2", "07", "-", "-", ";", ";", ",", " ", "\t", "?", "–", "x"]
PROSE_TOKENS = [
    *WHITESPACE_TOKENS,
    "\n",
    "\r\n",
    "p.",
    "Page",
    "1",
    "2",
    "3",
    "(a)",
    "²",
    "word",
    "(",
    ")",
]


@pytest.fixture(scope="module")
def garble(tmp_path_factory) -> str:
    rng = random.Random(8)

    def generate_text(tokens: list[str], max_tokens: int) -> str:
        return "".join(rng.choices(tokens, k=rng.randint(0, max_tokens)))

    def generate_cell() -> str:
        cell_specs = [
            (NUMERIC_TOKENS, 1),
            (NUMERIC_TOKENS, 4),
            (WORD_TOKENS, 1),
            (["Total", "TOTAL"], 1),
            (WHITESPACE_TOKENS + NUMERIC_TOKENS + WORD_TOKENS + WORD_TOKENS, 8),
        ]
        return generate_text(*rng.choice(cell_specs))

    raw_cells = [
        cell
        for table_idx in range(600)
        for cell in make_raw_cells(
            [
                [generate_cell() for _ in range(rng.randint(0, 1 + table_idx % 6))]
                for _ in range(rng.randint(1, 12))
            ],
            doc=f"{table_idx % 20}.pdf",
            table_idx=table_idx,
            source_page=str(table_idx % 7),
        )
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("garble"),
        raw_cells=raw_cells,
        page_text=[
            (f"{doc}.pdf", page_no, generate_text(PROSE_TOKENS, 150))
            for doc in range(20)
            for page_no in range(1, 24)
        ],
        manifest=[
            (pos, "2024", f"{pos % 300}.pdf", generate_text(PAGE_LIST_TOKENS, 5))
            for pos in range(1500)
        ],
        report_files=[(f"{doc}.pdf", 1, "2024", "report") for doc in range(200)],
    )


@pytest.mark.parametrize(
    "report",
    [
        cells.parse_cell_values,
        cells.split_label_units,
        cells.resolve_ambiguous_numbers,
        cells.link_footnotes,
        grids.unpivot_grids,
        grids.dated_kpi_values,
        grids.check_total_rows,
        pages.text_fallback_grids,
        pages.split_text_columns,
        pages.follow_page_references,
        manifest.split_page_blocks,
        manifest.lint_manifest,
        manifest.overlapping_manifest_rows,
    ],
    ids=lambda report: report.__name__,
)
def test_report_matches_sql_on_random_input(spark, garble, report):
    expected = open_duckdb(garble).execute(equivalent_sql(report.__name__)).fetchall()
    assert expected
    assert_same_rows(report(spark, garble), expected)
