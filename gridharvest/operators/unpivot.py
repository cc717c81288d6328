"""Unpivot grids with a detected layout into one record per indicator and value column, without a shuffle."""

from pyspark.sql import DataFrame

from gridharvest.functions.expressions import let, once
from gridharvest.functions.labels import accounting_method, label_base, label_unit
from gridharvest.functions.text import clean_text, join_distinct_columns
from gridharvest.operators.cells import with_parsed_value
from gridharvest.operators.grids import explode_body_rows, filter_grids_with_body

VALUE_FIELDS = [
    "row_no",
    "col_no",
    "kpi",
    "unit",
    "value_num",
    "value_text",
    "scope_boundary",
    "cell_note",
]


def extract_indicator_rows(grids: DataFrame) -> DataFrame:
    """Return the body rows that have both a name and a value, with the name split into `kpi` and `kpi_unit`.

    In a single-column grid, the name also serves as the value.
    """
    name_expr = "cells[kpi_col]"
    return (
        explode_body_rows(filter_grids_with_body(grids))
        .filter(_has_name_and_value_expr(name_expr))
        .selectExpr(
            "*", once(kpi=label_base(name_expr), kpi_unit=label_unit(name_expr))
        )
    )


def indicator_names_expr() -> str:
    """Build a SQL expression for the array of `kpi` names that `extract_indicator_rows` yields for a band of rows."""
    name_expr = "cells[name_col]"
    indicator_rows_expr = f"filter(rows, (cells, i) -> rows_before + i >= header_rows AND {_has_name_and_value_expr(name_expr)})"
    return let(
        "name_col",
        "kpi_col",
        f"transform({indicator_rows_expr}, cells -> {label_base(name_expr)})",
    )


def unpivot(grids: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per non-empty value cell, with `passthrough_cols` and `VALUE_FIELDS`.

    The unit combines the units found in the row label, the column label and the cell. The scope is the
    accounting method named in the column label or the cell's note, falling back to the column label.
    """
    scope_expr = f"coalesce({accounting_method('base')}, base)"
    heading_struct_expr = f"named_struct('base', base, 'unit', {label_unit('label')}, 'scope', {scope_expr})"
    heading_expr = let("base", label_base("label"), heading_struct_expr)
    value_cells = (
        extract_indicator_rows(
            grids.selectExpr(
                "*", f"transform(labels, label -> {heading_expr}) AS headings"
            )
        )
        .selectExpr("*", "posexplode(cells) AS (col_no, text)")
        .filter("text != '' AND (col_no != kpi_col OR size(cells) = 1)")
    )
    base_expr = "headings[col_no].base"
    note_scope_expr = accounting_method(f"concat({base_expr}, ' ', note)")
    parsed_cells = with_parsed_value(value_cells).selectExpr(
        "*",
        f"IF(note IS NULL, headings[col_no].scope, coalesce({note_scope_expr}, {base_expr})) AS scope_boundary",
        "headings[col_no].unit AS column_unit",
        f"{clean_text('value_unit')} AS cell_unit",
    )
    return parsed_cells.selectExpr(
        *passthrough_cols,
        "row_no",
        "col_no",
        "kpi",
        f"{join_distinct_columns(['kpi_unit', 'column_unit', 'cell_unit'], '; ')} AS unit",
        "value_num",
        "IF(value_num IS NULL, text, NULL) AS value_text",
        "scope_boundary",
        "nullif(note, scope_boundary) AS cell_note",
    )


def _has_name_and_value_expr(name_expr: str) -> str:
    return (
        f"{name_expr} != '' AND (size(cells) = 1 OR size(array_remove(cells, '')) > 1)"
    )
