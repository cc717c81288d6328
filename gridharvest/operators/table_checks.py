"""Consistency checks based on a table's column years and stated totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gridharvest.functions.expressions import aliased_columns, once
from gridharvest.functions.numbers import (
    CALENDAR_YEAR,
    first_calendar_year,
    four_digit_year,
    percent_change,
)
from gridharvest.functions.text import full_match
from gridharvest.operators.grids import filter_grids_with_body
from gridharvest.operators.unpivot import unpivot
from gridharvest.sources.tables import GRID_KEY

# Printed totals are rounded, so a computed sum may differ from them by these tolerances combined.
TOTAL_RELATIVE_TOLERANCE = 0.01
TOTAL_ABSOLUTE_TOLERANCE = 0.0000005


def get_reports_with_year(report_files: DataFrame) -> DataFrame:
    """Return `doc`, `issuer_id` and `report_year` for reports with a valid four-digit year."""
    reports = report_files.filter("kind = 'report'")
    return reports.selectExpr(
        "doc", "issuer_id", f"{four_digit_year('year')} AS report_year"
    ).dropna()


def extract_values_with_year(grids: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract numeric values from columns that have a year, along with that `value_year` and `passthrough_cols`.

    The year comes from the column label. If no label has one, it comes from the first body row, since
    header detection can mistake a row of years for numeric data.
    """
    year_cell_expr = (
        f"IF({full_match('text', CALENDAR_YEAR)}, try_cast(text AS int), NULL)"
    )
    year_candidates = filter_grids_with_body(grids).selectExpr(
        "*",
        once(
            label_years=f"transform(labels, label -> {first_calendar_year('label')})",
            row_years=f"transform(top[header_rows], text -> {year_cell_expr})",
        ),
    )
    grids_with_years = year_candidates.selectExpr(
        "*", "array_max(label_years) IS NULL AS by_row"
    ).filter("NOT by_row OR size(array_compact(row_years)) >= 2")
    value_year_expr = "IF(by_row, row_years, label_years)[col_no] AS value_year"
    return (
        unpivot(
            grids_with_years,
            *passthrough_cols,
            "header_rows",
            "by_row",
            value_year_expr,
        )
        .filter("value_year IS NOT NULL AND NOT (by_row AND row_no = header_rows)")
        .selectExpr(
            *passthrough_cols,
            "row_no",
            "col_no",
            "kpi",
            once(unit="unit", value_num="value_num"),
            "value_year",
            "IF(by_row, 'year_row', 'label') AS year_source",
        )
        .filter("value_num IS NOT NULL")
    )


def restated_values(grids: DataFrame, report_files: DataFrame) -> DataFrame:
    """Return values restated in the issuer's next report, ignoring those that conflict within a single report."""

    def reported_value_expr(year_offset: int) -> str:
        value_expr = f"IF(report_year = value_year + {year_offset}, value_num, NULL)"
        return f"IF(min({value_expr}) = max({value_expr}), min({value_expr}), NULL)"

    return (
        extract_values_with_year(
            grids.join(get_reports_with_year(report_files), "doc"),
            "issuer_id",
            "report_year",
        )
        .filter("report_year - value_year IN (0, 1)")
        .groupBy("issuer_id", "kpi", "unit", "value_year")
        .agg(
            *aliased_columns(
                first_value=reported_value_expr(0),
                restated_value=reported_value_expr(1),
            )
        )
        .filter("first_value != restated_value")
        .selectExpr(
            "*", f"{percent_change('first_value', 'restated_value')} AS change_pct"
        )
    )


def checked_totals(grids: DataFrame) -> DataFrame:
    """Reconcile each grid's first "Total" row with the sum of the values above it, per column.

    Each band is pre-aggregated up to its own first total row. Only these partial sums are combined per
    grid, and bands after the grid's first total row are discarded.
    """
    band_key = [*GRID_KEY, "rows_before"]
    total_row = F.min(expr("IF(lower(kpi) = 'total', row_no, NULL)")).over(
        Window.partitionBy(*band_key)
    )
    above_total_filter = "FILTER (WHERE total_row IS NULL OR row_no < total_row)"
    partial_sums = (
        unpivot(grids, *band_key)
        .withColumn("total_row", total_row)
        .groupBy(*band_key, "total_row", "col_no")
        .agg(
            *aliased_columns(
                stated="max(value_num) FILTER (WHERE row_no = total_row)",
                summed=f"sum(value_num) {above_total_filter}",
                n_terms=f"count(value_num) {above_total_filter}",
                n_text=f"count(value_text) {above_total_filter}",
            )
        )
    )
    tolerance = (
        f"{TOTAL_RELATIVE_TOLERANCE} * abs(stated_total) + {TOTAL_ABSOLUTE_TOLERANCE}"
    )
    return (
        partial_sums.withColumn(
            "first_total_row", F.min("total_row").over(Window.partitionBy(*GRID_KEY))
        )
        .filter("rows_before <= first_total_row")
        .groupBy(*GRID_KEY, "col_no")
        .agg(
            *aliased_columns(
                stated_total="max(stated)",
                summed_total="round(sum(summed), 6)",
                n_terms="int(sum(n_terms))",
                n_text="int(sum(n_text))",
            )
        )
        .filter("stated_total IS NOT NULL AND n_terms > 0")
        .selectExpr("*", f"abs(stated_total - summed_total) <= {tolerance} AS agrees")
    )
