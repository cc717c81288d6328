"""Jobs that load, edit and validate the manifest.

Jobs that write data take an optional `output` folder, which defaults to a new folder in the shared workspace.
"""

from pyspark.sql import DataFrame, SparkSession

from gridharvest.functions.pages import block_name
from gridharvest.operators import manifest
from gridharvest.operators.page_ranges import explode_pages
from gridharvest.plans.inputs import landed, read_landed_tables
from gridharvest.sinks.files import write_files
from gridharvest.sinks.keyed_table import KeyedTable
from gridharvest.sinks.quarantine import write_with_quarantine
from gridharvest.sources import manifest_csv
from gridharvest.workspace import new_temp_path


def validate_manifest_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate each uploaded manifest file, quarantining rejected files with their content and rejection reasons."""
    uploads = landed(spark, folder, "manifest_files").selectExpr(
        "*", "csv_text AS upload"
    )
    validation_cols = ["missing_columns", "n_records", "long_records", "accepted"]
    validated = manifest_csv.check_files(uploads).selectExpr(
        "file_id",
        "file_name",
        *validation_cols,
        "IF(accepted, NULL, upload) AS csv_text",
    )
    written = write_with_quarantine(
        validated,
        "accepted",
        output or new_temp_path(spark, "uploads"),
        "checked_uploads",
    )
    return written.select("file_id", *validation_cols)


def read_manifest_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the uploaded manifests as CSV files and load records from the valid ones, using each file's own header."""
    output = output or new_temp_path(spark, "uploads")
    uploads = landed(spark, folder, "manifest_files")
    write_files(
        uploads.selectExpr("concat(file_id, '.csv') AS name", "csv_text AS content"),
        output,
    )
    files = manifest_csv.read_files(spark, output).selectExpr(
        "try_cast(replace(file_name, '.csv') AS bigint) AS file_id", "csv_text"
    )
    # The folder may still contain stale files from uploads that have since been removed.
    current_files = files.join(uploads, "file_id", "left_semi")
    return manifest_csv.accepted_records(
        manifest_csv.check_files(current_files), "file_id"
    )


def apply_manifest_edits(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the manifest to a table, merge in the change feed of inserts, updates and deletes, and return the result."""
    manifest_rows, edits = read_landed_tables(
        spark, folder, "manifest", "manifest_edits"
    )
    table = KeyedTable(
        spark, output or new_temp_path(spark, "manifest"), ["manifest_pos"]
    )
    table.replace(manifest.with_default_edit_id(manifest_rows))
    table.replace(manifest.upserts(manifest.get_latest_edits(edits)), cleared=edits)
    return table.read()


def split_page_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Split the manifest into a work list of page blocks, excluding missing documents and unknown pages."""
    blocks = manifest.work_list(
        *read_landed_tables(spark, folder, "manifest", "report_files")
    )
    return blocks.selectExpr(
        *manifest.BLOCK_POSITION_COLUMNS,
        "doc",
        "page_block",
        f"{block_name('page_block')} AS block_name",
    )


def expand_page_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each manifest row's page lists and ranges into individual page numbers."""
    return explode_pages(landed(spark, folder, "manifest")).select(
        "manifest_pos", "page_no", "pdf_path"
    )


def lint_manifest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Split the manifest into valid and quarantined rows, and return the quarantined rows' validation problems."""
    validated = manifest.with_validation_problems(
        *read_landed_tables(
            spark, folder, "manifest", "report_files", "topic_spec", "page_text"
        )
    )
    written = write_with_quarantine(
        validated,
        "size(problems) = 0",
        output or new_temp_path(spark, "lint"),
        "checked_manifest",
    )
    return written.filter("verdict = 'quarantine'").selectExpr(
        "manifest_pos", "explode(problems) AS problem"
    )


def overlapping_manifest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of manifest rows with overlapping pages, which would publish duplicate tables."""
    return manifest.find_overlapping_rows(landed(spark, folder, "manifest"))
