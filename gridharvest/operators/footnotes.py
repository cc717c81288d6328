"""Resolve the footnote markers that text cleaning strips from cells."""

from pyspark.sql import DataFrame

from gridharvest.functions.expressions import aliased_columns, once, quoted
from gridharvest.functions.text import (
    FOOTNOTE_MARK,
    LINE_BREAK,
    WHITE_SPACE,
    clean_text,
)
from gridharvest.operators.scaling import attach
from gridharvest.sources.tables import CELL_KEY

_FOOTNOTE_START_PATTERN = quoted(
    rf"\A{WHITE_SPACE}*+({FOOTNOTE_MARK}){WHITE_SPACE}++(?!\z)"
)


def resolve_cell_footnotes(raw_cells: DataFrame, page_text: DataFrame) -> DataFrame:
    """Return each distinct `mark` per cell, with the first matching `footnote` on the cell's page, or null."""
    cell_marks = raw_cells.selectExpr(
        *CELL_KEY,
        "source_page",
        f"explode(regexp_extract_all(text, {quoted(FOOTNOTE_MARK)}, 0)) AS mark",
    ).distinct()
    join_keys = ["doc", "source_page", "mark"]
    footnotes = (
        page_text.selectExpr(
            "doc",
            "string(page_no) AS source_page",
            f"posexplode(split(text, {quoted(LINE_BREAK)})) AS (line_no, line)",
        )
        .selectExpr(
            "*", once(mark=f"regexp_extract(line, {_FOOTNOTE_START_PATTERN}, 1)")
        )
        .filter("mark != ''")
        .groupBy(*join_keys)
        .agg(
            *aliased_columns(
                rest=f"regexp_replace(min_by(line, line_no), {_FOOTNOTE_START_PATTERN}, '')"
            )
        )
        .selectExpr(*join_keys, f"{clean_text('rest')} AS footnote")
    )
    return attach(cell_marks, footnotes, join_keys, "left").selectExpr(
        *CELL_KEY, "mark", "footnote"
    )
