"""Build the two extraction outputs: the long-format indicator dataset and the underlying raw tables."""

from pyspark.sql import DataFrame

from gridharvest.functions.expressions import aliased_columns, once, quoted
from gridharvest.functions.numbers import format_double
from gridharvest.functions.pages import block_name
from gridharvest.functions.text import clean_text, join_distinct
from gridharvest.operators.cascade import TABLE_POSITION_COLUMNS
from gridharvest.operators.grids import explode_body_rows
from gridharvest.operators.manifest import METADATA_COLUMNS
from gridharvest.operators.unpivot import unpivot
from gridharvest.sources.tables import BLOCK_KEY, PUBLISHED_FIELDS, TEXT

# Unique key of a dataset row, and also the sort key for document order.
ROW_POSITION_COLUMNS = [*TABLE_POSITION_COLUMNS, "row_no", "col_no"]

_FINGERPRINT_KEY = ["doc", "year", "table_name"]


def build_kpi_rows(tables: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot the selected tables into one row per value cell, with the metadata of its manifest row.

    Input order is preserved, so sorting the tables also sorts the much larger dataset by `ROW_POSITION_COLUMNS`.
    `year` always comes from the manifest, even if a column holds an earlier year's values; see
    `table_checks.extract_values_with_year` for the column's own year.
    """
    values = unpivot(
        _with_clean_notes(tables),
        *passthrough_columns,
        *TABLE_POSITION_COLUMNS,
        "doc",
        "source_page",
        *METADATA_COLUMNS,
    )
    return _select_dataset_columns(values, *passthrough_columns, *ROW_POSITION_COLUMNS)


def block_values(tables: DataFrame) -> DataFrame:
    """Unpivot each block's values: the part of `build_kpi_rows` that doesn't depend on the manifest row."""
    return unpivot(tables, *BLOCK_KEY, "table_no", "source_page")


def build_records_from_listed_values(
    values: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Build dataset records, keeping `passthrough_columns`, from `block_values` output joined to its manifest rows."""
    return _select_dataset_columns(_with_clean_notes(values), *passthrough_columns)


def _with_clean_notes(df: DataFrame) -> DataFrame:
    return df.selectExpr("* EXCEPT (notes)", once(notes=clean_text("notes")))


def _select_dataset_columns(values: DataFrame, *passthrough_columns: str) -> DataFrame:
    return values.selectExpr(
        *passthrough_columns,
        "doc",
        "year",
        "pillar",
        "category",
        "kpi",
        "unit",
        "value_num",
        "value_text",
        "scope_boundary",
        f"IF(cell_note IS NULL, notes, {join_distinct('array(notes, cell_note)', '; ')}) AS notes",
        "source_page",
        "table_name",
    )


def to_published_schema(dataset: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select `passthrough_columns` and the ten published columns, coalescing text and numeric values into `value`."""
    with_value = dataset.selectExpr(
        "*", f"coalesce(value_text, {format_double('value_num')}) AS value"
    )
    return with_value.selectExpr(*passthrough_columns, *PUBLISHED_FIELDS)


def build_raw_table_rows(tables: DataFrame) -> DataFrame:
    """Return the body rows of the selected tables with their column labels, metadata and the table's file stem."""
    pages_expr = block_name(f"IF(engine = {quoted(TEXT)}, source_page, page_block)")
    with_file_stem = tables.selectExpr(
        "*", once(file_stem=f"concat_ws('_', year, table_name, {pages_expr}, table_no)")
    )
    return explode_body_rows(with_file_stem).selectExpr(
        *TABLE_POSITION_COLUMNS,
        "row_no",
        "doc",
        "file_stem",
        "labels",
        "cells",
        "year",
        "pillar",
        "category",
        "source_page",
        "table_name",
    )


def compute_fingerprints(dataset: DataFrame) -> DataFrame:
    """Compute the row count and the sum of 64-bit row hashes per document, year and topic, ignoring position columns.

    Datasets can later be compared by fingerprint, without storing or shuffling their rows.
    """
    content_columns = ", ".join(
        column for column in dataset.columns if column not in ROW_POSITION_COLUMNS
    )
    digest_expr = f"sum(CAST(xxhash64({content_columns}) AS decimal(28)))"
    return dataset.groupBy(*_FINGERPRINT_KEY).agg(
        *aliased_columns(n_rows="count(*)", digest=digest_expr)
    )


def compare_fingerprints(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two `compute_fingerprints` results, returning both row counts and whether the rows changed."""
    old, new = (
        df.selectExpr(*_FINGERPRINT_KEY, "struct(n_rows, digest)")
        for df in (before, after)
    )
    return (
        old.toDF(*_FINGERPRINT_KEY, "old")
        .join(new.toDF(*_FINGERPRINT_KEY, "new"), _FINGERPRINT_KEY, "full")
        .selectExpr(
            *_FINGERPRINT_KEY,
            "coalesce(old.n_rows, 0) AS rows_before",
            "coalesce(new.n_rows, 0) AS rows_after",
            "old IS DISTINCT FROM new AS changed",
        )
    )
