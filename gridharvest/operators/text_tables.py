"""Build tables from plain page text, as a fallback for pages on which no parser finds a grid."""

from pyspark.sql import DataFrame

from gridharvest.functions.expressions import aliased_columns, once, over, quoted
from gridharvest.functions.numbers import CALENDAR_YEAR, is_no_value
from gridharvest.functions.text import (
    LINE_BREAK,
    WHITE_SPACE,
    split_and_clean,
    clean_text,
    join_distinct,
    full_match,
    coalesce_empty,
)
from gridharvest.operators.grids import MAX_HEADER_ROWS
from gridharvest.sources.tables import PAGE_KEY, TEXT

COLUMN_GAP_PATTERN = f"{WHITE_SPACE}{{2,}}+"
# Matches a cell in which a digit precedes any letter, unless it is a unit in parentheses.
_NUMERIC_CELL_PATTERN = r"(?!\(.*\p{L})[^\p{L}0-9]*+[0-9].*"


def build_single_column_tables(pages: DataFrame) -> DataFrame:
    """Replace each page's `text` with a single-column grid of its non-empty lines, including layout columns.

    A single-column row never contains two numbers, so the header always spans `MAX_HEADER_ROWS` rows. Pages
    with no lines after the header are dropped.
    """
    page_lines = pages.selectExpr(
        "* EXCEPT (text)", once(lines=split_and_clean("text", LINE_BREAK))
    )
    return page_lines.filter(f"size(lines) > {MAX_HEADER_ROWS}").selectExpr(
        "* EXCEPT (lines)",
        f"{quoted(TEXT)} AS engine",
        "string(page_no) AS source_page",
        f"array({join_distinct(f'slice(lines, 1, {MAX_HEADER_ROWS})', ' ')}) AS labels",
        "0 AS kpi_col",
        f"{MAX_HEADER_ROWS} AS header_rows",
        f"size(lines) - {MAX_HEADER_ROWS} AS body_rows",
        "0 AS rows_before",
        "transform(lines, line -> array(line)) AS rows",
    )


def split_lines_at_gaps(pages: DataFrame) -> DataFrame:
    """Split each non-empty line into `cells` at column gaps, padded to the page's maximum cell count.

    Lines are split before cleaning, because cleaning collapses whitespace.
    """
    split_expr = f"transform(split({coalesce_empty('text')}, {quoted(LINE_BREAK)}), line -> {split_and_clean('line', COLUMN_GAP_PATTERN)})"
    return (
        pages.selectExpr(
            *PAGE_KEY, once(lines=f"filter({split_expr}, pieces -> size(pieces) > 0)")
        )
        .selectExpr("*", "array_max(transform(lines, pieces -> size(pieces))) AS width")
        .selectExpr(*PAGE_KEY, "width", "posexplode(lines) AS (row_no, pieces)")
        .selectExpr(
            *PAGE_KEY,
            "row_no",
            "size(pieces) AS n_pieces",
            "concat(pieces, array_repeat('', width - size(pieces))) AS cells",
        )
    )


def explode_rows_to_cells(rows: DataFrame, engine: str = TEXT) -> DataFrame:
    """Explode parser rows with `doc`, `page_no`, `row_no` and a `cells` array into raw cells, one grid per page."""
    return rows.selectExpr(
        "doc",
        "string(page_no) AS page_block",
        f"{quoted(engine)} AS engine",
        "0 AS table_idx",
        "string(page_no) AS source_page",
        "row_no AS row_idx",
        "posexplode(cells) AS (col_idx, text)",
    )


def parse_whitespace_tables(pages: DataFrame) -> DataFrame:
    """Parse each run of two or more multi-column lines into a grid with layout columns, numbered by `table_no` per page.

    The header ends before the first line with a numeric value; years in a table's first line don't count as values.
    A header line with too few cells is assumed to have an empty corner cell and is right-aligned. In a short body line,
    each cell is assigned to the nearest column. The first column holds the indicator names.
    """
    table_key = [*PAGE_KEY, "table_no"]
    table_window = over(*table_key)
    ordered_window = over(*table_key, order="line_no")
    is_year_header = f"line_no = min(line_no) {table_window} AND only_years"
    annotated_lines = (
        _group_consecutive_lines(_parse_multi_column_lines(pages))
        .selectExpr(
            "*",
            f"max(size(cells)) {table_window} AS width",
            f"row_number() {ordered_window} - 1 AS row_no",
        )
        .selectExpr(
            "*",
            "size(cells) = width AS is_full",
            f"has_figures AND NOT ({is_year_header}) AS in_body",
        )
        .selectExpr(
            "*",
            f"coalesce(min(IF(in_body, row_no, NULL)) {table_window}, 1) AS header_rows",
            f"max_by(cells, struct(is_full, line_no)) {table_window} AS model",
            f"size(array_distinct(flatten(collect_set(IF(is_full, gaps, NULL)) {table_window}))) = 1 AS evenly_spaced",
        )
    )
    # When cells are separated by fixed-width gaps rather than aligned, an empty cell appears as a double gap.
    distance = "abs(IF(evenly_spaced, cell.spaces - column.spaces, cell.middle - column.middle))"
    column_distances = (
        f"transform(model, (column, place) -> struct({distance} AS distance, place))"
    )
    column_indices = f"""CASE
        WHEN is_full OR row_no < header_rows THEN sequence(width - size(cells), width - 1)
        WHEN nearest = array_distinct(nearest) THEN nearest
        ELSE sequence(0, size(cells) - 1) END"""
    padded_row = f"transform(sequence(0, width - 1), place -> {coalesce_empty('try_element_at(by_place, place)')})"
    header_label = join_distinct(
        "transform(slice(rows, 1, header_rows), line -> line[i])", " "
    )
    return (
        annotated_lines.selectExpr(
            "*",
            f"transform(cells, cell -> array_min({column_distances}).place) AS nearest",
        )
        .selectExpr(
            "*", once(by_place=f"map_from_arrays({column_indices}, cells.text)")
        )
        .groupBy(*table_key, "header_rows")
        .agg(
            *aliased_columns(
                rows=f"sort_array(collect_list(struct(row_no, {padded_row} AS line))).line"
            )
        )
        .selectExpr(
            "*",
            f"transform(rows[0], (cell, i) -> coalesce(nullif({header_label}, ''), concat('column_', i + 1))) AS labels",
            "0 AS kpi_col",
            "size(rows) - header_rows AS body_rows",
            "0 AS rows_before",
        )
    )


def _parse_multi_column_lines(pages: DataFrame) -> DataFrame:
    """Return lines with multiple `cells`, each with its text, midpoint offset (`middle`) and total gap `spaces` before it."""
    line_break_pattern = quoted(rf"\r\n|{LINE_BREAK}")
    cell_pattern = quoted(rf"(?s)({WHITE_SPACE}*+)(.+?)(?={COLUMN_GAP_PATTERN}|\z)")

    def cumulative_length(array_col: str) -> str:
        return f"length(array_join(slice({array_col}, 1, i + 1), ''))"

    cell_expr = f"""struct({clean_text("piece")} AS text, {cumulative_length("spaces")} AS spaces,
        {cumulative_length("spaces")} + {cumulative_length("pieces")} - length(piece) / 2 AS middle)"""
    is_value_cell = (
        f"{full_match('text', _NUMERIC_CELL_PATTERN)} OR {is_no_value('text')}"
    )
    return (
        pages.selectExpr(
            *PAGE_KEY,
            f"posexplode(split(text, {line_break_pattern})) AS (line_no, line)",
        )
        .filter(f"line RLIKE {quoted(COLUMN_GAP_PATTERN)}")
        .selectExpr(
            "*",
            once(
                spaces=f"regexp_extract_all(line, {cell_pattern}, 1)",
                pieces=f"regexp_extract_all(line, {cell_pattern}, 2)",
            ),
        )
        .selectExpr(
            "*",
            once(
                cells=f"filter(transform(pieces, (piece, i) -> {cell_expr}), cell -> cell.text != '')"
            ),
        )
        .filter("size(cells) > 1")
        .selectExpr(
            "*",
            f"filter(slice(cells.text, 2, size(cells)), text -> {is_value_cell}) AS figures",
        )
        .selectExpr(
            *PAGE_KEY,
            "line_no",
            "cells",
            "transform(slice(spaces, 2, size(spaces)), gap -> length(gap)) AS gaps",
            "size(figures) > 0 AS has_figures",
            f"forall(figures, text -> text RLIKE {quoted('^' + CALENDAR_YEAR)}) AS only_years",
        )
    )


def _group_consecutive_lines(lines: DataFrame) -> DataFrame:
    return (
        lines.selectExpr(
            "*", f"line_no - row_number() {over(*PAGE_KEY, order='line_no')} AS run"
        )
        .selectExpr("*", f"count(*) {over(*PAGE_KEY, 'run')} AS n_lines")
        .filter("n_lines > 1")
        .selectExpr("*", f"dense_rank() {over(*PAGE_KEY, order='run')} AS table_no")
    )
