"""Reports on all landed grids, including those not listed in the manifest."""

from pyspark.sql import DataFrame, SparkSession

from gridharvest.operators import table_checks
from gridharvest.operators.grids import (
    explode_grid_rows,
    get_grid_layouts,
    filter_grids_with_body,
)
from gridharvest.operators.stitching import continued_tables
from gridharvest.operators.table_matching import (
    carry_forward_pages,
    find_matching_tables,
)
from gridharvest.operators.unpivot import unpivot
from gridharvest.plans.inputs import landed, read_landed_grids, read_landed_tables
from gridharvest.sources.tables import GRID_KEY


def compact_grids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each grid as equal-length rows, dropping empty rows and columns and reindexing the rest."""
    rows = explode_grid_rows(read_landed_grids(spark, folder))
    return rows.selectExpr(
        *GRID_KEY, "row_no", "row_ids[row_no - rows_before] AS row_idx", "cells"
    )


def detect_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each grid's dimensions and its number of header and body rows."""
    grids = get_grid_layouts(read_landed_grids(spark, folder))
    return grids.selectExpr(
        *GRID_KEY, "n_rows", "size(col_ids) AS n_cols", "header_rows", "body_rows"
    )


def collapse_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each grid's header rows into a single label per column."""
    columns = get_grid_layouts(read_landed_grids(spark, folder)).selectExpr(
        "*", "posexplode_outer(labels) AS (col_no, label)"
    )
    return columns.selectExpr(
        *GRID_KEY, "col_no", "col_ids[col_no] AS col_idx", "label"
    )


def choose_kpi_column(spark: SparkSession, folder: str) -> DataFrame:
    """Select each grid's column with the most text cells, which most likely contains the indicator names."""
    grids = filter_grids_with_body(get_grid_layouts(read_landed_grids(spark, folder)))
    return grids.selectExpr(
        *GRID_KEY, "kpi_col AS col_no", "labels[kpi_col] AS label", "kpi_score AS score"
    )


def unpivot_grids(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot each grid into one row per indicator and value column, with its number, unit, scope and note."""
    return unpivot(read_landed_grids(spark, folder), *GRID_KEY)


def dated_kpi_values(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each numeric value with its column's year, so comparative figures aren't attributed to the wrong year."""
    return table_checks.extract_values_with_year(
        read_landed_grids(spark, folder), *GRID_KEY
    )


def find_restated_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find values that differ between the original report and the issuer's next report."""
    return table_checks.restated_values(
        read_landed_grids(spark, folder), landed(spark, folder, "report_files")
    )


def check_total_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile reported totals with the sum of the rows above them; a mismatch suggests a misparsed value."""
    return table_checks.checked_totals(read_landed_grids(spark, folder))


def stitch_continued_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return each grid's position within a multi-page table, identified by its repeated header."""
    return continued_tables(read_landed_grids(spark, folder))


def match_tables_across_years(spark: SparkSession, folder: str) -> DataFrame:
    """Match each table to its counterparts in the issuer's next report, so manifest pages can be carried forward."""
    return find_matching_tables(
        read_landed_grids(spark, folder), landed(spark, folder, "report_files")
    )


def carry_manifest_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest pages to add to the manifest by locating each listed table in the following year's report."""
    return carry_forward_pages(
        read_landed_grids(spark, folder),
        *read_landed_tables(spark, folder, "report_files", "manifest")
    )
