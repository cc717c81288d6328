"""Expand the manifest into page blocks and pages, apply edits to it and validate it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead

from gridharvest.functions.expressions import aliased_columns, once, quoted
from gridharvest.functions.numbers import four_digit_year
from gridharvest.functions.pages import (
    UNKNOWN_PAGES,
    has_ignored_chunk,
    page_blocks,
    parse_page_ranges,
    disjoint_page_ranges,
)
from gridharvest.functions.text import fill_nulls_with_empty, trim_space
from gridharvest.functions.times import truncate_to_hour
from gridharvest.operators.page_ranges import (
    join_on_page_ranges,
    find_overlapping_ranges,
)
from gridharvest.operators.scaling import attach
from gridharvest.sources.tables import MANIFEST_FIELDS

BLOCK_POSITION_COLUMNS = ["manifest_pos", "block_pos"]
# Columns propagated from a manifest row to every record extracted for it.
METADATA_COLUMNS = ["year", "table_name", "pillar", "category", "notes"]
DELETE = "delete"


def fill_null_fields(manifest: DataFrame) -> DataFrame:
    """Select `manifest_pos` and the seven manifest fields, replacing null fields with empty strings."""
    return manifest.selectExpr("manifest_pos", *fill_nulls_with_empty(*MANIFEST_FIELDS))


def work_list(manifest: DataFrame, report_files: DataFrame) -> DataFrame:
    """Return one record per page block of each manifest row whose document exists and whose pages are known."""
    rows = fill_null_fields(manifest).withColumnRenamed("pdf_path", "doc")
    return (
        rows.join(report_files, "doc", "left_semi")
        .selectExpr("*", f"posexplode({page_blocks('pages')}) AS (place, page_block)")
        .selectExpr(
            "manifest_pos",
            "place + 1 AS block_pos",
            "doc",
            "page_block",
            *METADATA_COLUMNS,
        )
    )


def filter_listed_pages(pages: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the rows of `pages` listed in the manifest, with each listing's `table_name`. May contain duplicates."""
    return join_on_page_ranges(
        pages, manifest.selectExpr("pdf_path AS doc", "pages", "table_name").distinct()
    ).drop("pages")


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each manifest position by event time, regardless of arrival order."""
    edit_struct = f"struct(edit_kind, {', '.join(MANIFEST_FIELDS)}, edit_id)"
    latest_edits = edits.groupBy("manifest_pos").agg(
        *aliased_columns(edit=f"max_by({edit_struct}, struct(edited_at, edit_id))")
    )
    return latest_edits.select("manifest_pos", "edit.*")


def upserts(edits: DataFrame) -> DataFrame:
    """Return the manifest rows that the edits insert or update."""
    return edits.filter(col("edit_kind") != DELETE).drop("edit_kind")


def with_default_edit_id(manifest: DataFrame) -> DataFrame:
    """Return the manifest rows with a null `edit_id`, which marks them as unedited."""
    return manifest.selectExpr(
        "manifest_pos", *MANIFEST_FIELDS, "bigint(NULL) AS edit_id"
    )


def apply_edits(manifest: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply inserts, updates and deletes to the manifest, recording the `edit_id` that produced each changed row."""
    return (
        with_default_edit_id(manifest)
        .join(edits, "manifest_pos", "left_anti")
        .unionByName(upserts(get_latest_edits(edits)))
    )


def fill_unknown_pages(manifest: DataFrame, reference_manifest: DataFrame) -> DataFrame:
    """Replace "?" pages with those of the last `reference_manifest` row that lists pages for the same document and topic.

    `filled` flags the rows that changed.
    """
    join_keys = ["pdf_path", "table_name"]
    rows_with_pages = fill_null_fields(reference_manifest).filter(
        f"size({parse_page_ranges('pages')}) > 0"
    )
    pages_lookup = rows_with_pages.groupBy(*join_keys).agg(
        *aliased_columns(answer="max_by(pages, manifest_pos)")
    )
    return (
        attach(manifest, pages_lookup, join_keys, "left")
        .selectExpr(
            "*",
            f"answer IS NOT NULL AND {trim_space('pages')} = {quoted(UNKNOWN_PAGES)} AS filled",
        )
        .withColumn("pages", expr("IF(filled, answer, pages)"))
        .select(*manifest.columns, "filled")
    )


def build_version_history(edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of the edited rows. A version is valid until the next edit; a delete only closes one.

    Edits are ordered within hourly buckets, and the buckets are ordered separately, so that a heavily
    edited row doesn't skew a single task.
    """
    bucket_keys = ["manifest_pos", "hour"]
    bucketed_edits = edits.selectExpr(
        "edit_id",
        "manifest_pos",
        "edit_kind",
        *MANIFEST_FIELDS,
        "edited_at",
        f"{truncate_to_hour('edited_at')} AS hour",
    )
    next_bucket_starts = (
        bucketed_edits.groupBy(*bucket_keys)
        .agg(F.min("edited_at").alias("first_at"))
        .select(
            *bucket_keys,
            lead("first_at")
            .over(Window.partitionBy("manifest_pos").orderBy("hour"))
            .alias("next_hour_at"),
        )
    )
    return (
        bucketed_edits.join(next_bucket_starts, bucket_keys)
        .distinct()
        .withColumn(
            "next_at",
            lead("edited_at").over(
                Window.partitionBy(*bucket_keys).orderBy("edited_at", "edit_id")
            ),
        )
        .transform(upserts)
        .withColumns(
            {
                "valid_from": col("edited_at"),
                "valid_to": coalesce("next_at", "next_hour_at"),
            }
        )
        .select("edit_id", "manifest_pos", *MANIFEST_FIELDS, "valid_from", "valid_to")
        .selectExpr("*", "valid_to IS NULL AS is_current")
    )


def with_validation_problems(
    manifest: DataFrame,
    report_files: DataFrame,
    topic_spec: DataFrame,
    page_text: DataFrame,
) -> DataFrame:
    """Return each manifest row unchanged, with an array of the `problems` that a run would silently ignore."""
    rows = manifest.selectExpr(
        "manifest_pos",
        f"struct({', '.join(MANIFEST_FIELDS)}) AS original",
        *fill_nulls_with_empty(*MANIFEST_FIELDS),
    )
    first_occurrences = rows.groupBy(*MANIFEST_FIELDS).agg(
        F.min("manifest_pos").alias("first_pos")
    )
    last_pages = page_text.groupBy(col("doc").alias("pdf_path")).agg(
        F.max("page_no").alias("last_page")
    )
    enriched_rows = (
        attach(
            attach(rows, first_occurrences, MANIFEST_FIELDS),
            last_pages,
            "pdf_path",
            "left",
        )
        .join(
            report_files.selectExpr("doc AS pdf_path", "true AS doc_exists"),
            "pdf_path",
            "left",
        )
        .join(
            topic_spec.selectExpr("table_name", "true AS topic_exists"),
            "table_name",
            "left",
        )
        .selectExpr("*", f"{disjoint_page_ranges('pages')} AS runs")
    )
    checks = {
        "BAD_YEAR": f"{four_digit_year('year')} IS NULL",
        "UNKNOWN_TOPIC": "topic_exists IS NULL",
        "MISSING_DOC": "doc_exists IS NULL",
        "NO_PAGES": "size(runs) = 0",
        "IGNORED_CHUNK": has_ignored_chunk("pages"),
        "PAGE_OUT_OF_RANGE": "last_page IS NOT NULL AND exists(runs, run -> run[0] = 0 OR run[1] > last_page)",
        "REPEATED_ROW": "manifest_pos > first_pos",
    }
    problem_exprs = ", ".join(
        f"IF({condition}, '{problem}', '')" for problem, condition in checks.items()
    )
    return enriched_rows.selectExpr(
        "manifest_pos",
        "original.*",
        once(problems=f"array_remove(array({problem_exprs}), '')"),
    )


def find_overlapping_rows(manifest: DataFrame) -> DataFrame:
    """Return the pairs of manifest rows whose pages overlap within a document."""
    page_lists = manifest.filter("pdf_path != ''").selectExpr(
        "pdf_path AS doc", "pages", "manifest_pos", *fill_nulls_with_empty("table_name")
    )
    pair_keys = aliased_columns(
        first_pos="least(one.manifest_pos, other.manifest_pos)",
        second_pos="greatest(one.manifest_pos, other.manifest_pos)",
        pdf_path="doc",
    )
    overlap_aggs = aliased_columns(
        shared_pages="try_sum(try_add(last_page - first_page, 1))",
        first_shared_page="min(first_page)",
        same_topic="bool_and(one.table_name = other.table_name)",
    )
    return find_overlapping_ranges(page_lists).groupBy(*pair_keys).agg(*overlap_aggs)
