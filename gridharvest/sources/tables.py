"""Schemas, keys and readers for the landed tables in an input directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridharvest.sources.document_parts import prune_partitions
from gridharvest.sources.files import require_path

# Required manifest columns.
MANIFEST_FIELDS = [
    "year",
    "pdf_path",
    "pages",
    "table_name",
    "pillar",
    "category",
    "notes",
]
# The header of the published dataset, followed by the corresponding table column names.
PUBLISHED_HEADER = [
    "Year",
    "Pillar",
    "Category",
    "KPI",
    "Unit",
    "Value",
    "Scope_Boundary",
    "Notes",
    "Source_Page",
    "Table_Name",
]
PUBLISHED_FIELDS = [name.lower() for name in PUBLISHED_HEADER]

PAGE_KEY = ["doc", "page_no"]
BLOCK_KEY = ["doc", "page_block"]
GRID_KEY = [*BLOCK_KEY, "engine", "table_idx"]
CELL_KEY = [*GRID_KEY, "row_idx", "col_idx"]
# Hash of a cell's 64x64 tile. Colocates neighboring cells in a shuffle while spreading a large grid across partitions.
TILE_HASH_EXPR = "hash(shiftright(row_idx, 6), shiftright(col_idx, 6))"

# Table extraction engines for a page block, in order of preference.
LATTICE = "lattice"
STREAM = "stream"
TEXT = "text"

_MANIFEST_FIELDS_DDL = ", ".join(f"{name} string" for name in MANIFEST_FIELDS)
_GRID_DDL = "doc string, page_block string, engine string, table_idx int"

SCHEMAS = {
    "raw_cells": f"{_GRID_DDL}, source_page string, row_idx int, col_idx int, text string, landed_at timestamp_ntz",
    "page_text": "doc string, page_no bigint, text string, landed_at timestamp_ntz",
    "report_files": (
        "doc string, issuer_id bigint, year string, kind string, overview_doc string, amends_doc string, "
        "landed_at timestamp_ntz"
    ),
    "issuers": "issuer_id bigint, issuer_name string, sector string",
    "manifest": f"manifest_pos bigint, {_MANIFEST_FIELDS_DDL}",
    "manifest_edits": (
        f"edit_id bigint, manifest_pos bigint, edit_kind string, {_MANIFEST_FIELDS_DDL}, "
        "edited_at timestamp_ntz, landed_at timestamp_ntz"
    ),
    "manifest_files": "file_id bigint, file_name string, csv_text string",
    "engine_attempts": (
        "attempt_id bigint, doc string, page_block string, engine string, status string, error_text string, "
        "duration_ms bigint, started_at timestamp_ntz, landed_at timestamp_ntz"
    ),
    "grid_reviews": f"review_id bigint, {_GRID_DDL}, first_body_row int, label_col int",
    "published_kpis": (
        "row_id bigint, issuer_id bigint, year string, pillar string, category string, kpi string, unit string, "
        "value string, scope_boundary string, notes string, source_page string, table_name string, "
        "published_at timestamp_ntz"
    ),
    "topic_spec": "table_name string, pillar string, category string, notes string, keywords array<string>",
    "unit_factors": "unit string, base_unit string, factor double",
}


def table_file(name: str) -> str:
    """Return the name of a table's Parquet file or directory."""
    return f"{name}.parquet"


def table_path(input_dir: str, name: str) -> str:
    """Return the path of a table in an input directory."""
    return f"{input_dir}/{table_file(name)}"


def read_table(
    spark: SparkSession,
    input_dir: str,
    name: str,
    documents_df: DataFrame | None = None,
) -> DataFrame:
    """Read a landed table with its declared schema. `documents_df` prunes partitions; other documents may remain."""
    return prune_partitions(
        spark.read.schema(SCHEMAS[name]).parquet(table_path(input_dir, name)),
        documents_df,
    )


def read_validated_table(
    spark: SparkSession, input_dir: str, name: str, required_columns: Sequence[str]
) -> DataFrame:
    """Read a manually created table, raising an error for missing required columns instead of reading them as null."""
    path = table_path(input_dir, name)
    require_path(spark, path, f"Table {name}")
    actual_columns = spark.read.parquet(path).columns
    if missing_columns := [
        column for column in required_columns if column not in actual_columns
    ]:
        raise ValueError(
            f"Table {name} lacks the columns {', '.join(missing_columns)}."
        )
    return read_table(spark, input_dir, name)
