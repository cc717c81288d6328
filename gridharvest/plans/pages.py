"""Reports on documents and their page text."""

from pyspark.sql import DataFrame, SparkSession

from gridharvest.operators import pages, text_tables, topics
from gridharvest.operators.amendments import resolve_amendment_families
from gridharvest.operators.grids import explode_body_rows
from gridharvest.operators.manifest import filter_listed_pages
from gridharvest.operators.unpivot import unpivot
from gridharvest.plans.inputs import landed, read_landed_tables
from gridharvest.sources.tables import PAGE_KEY


def text_fallback_grids(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each page to the single-column table used as a fallback when no parser finds a grid."""
    tables = text_tables.build_single_column_tables(
        pages.deduplicate_pages(landed(spark, folder, "page_text"))
    )
    return explode_body_rows(tables).selectExpr(
        *PAGE_KEY, "row_no", "labels[0] AS label", "cells[0] AS line"
    )


def split_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Split each line of page text into cells at wide whitespace gaps."""
    return text_tables.split_lines_at_gaps(
        pages.deduplicate_pages(landed(spark, folder, "page_text"))
    )


def unpivot_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Parse consecutive lines with wide whitespace gaps as multi-column tables and unpivot them into indicators."""
    tables = text_tables.parse_whitespace_tables(
        pages.deduplicate_pages(landed(spark, folder, "page_text"))
    )
    return unpivot(tables, *PAGE_KEY, "table_no")


def find_page_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count the page references, such as "see p. 12", on each page."""
    return pages.count_references(landed(spark, folder, "page_text"))


def follow_page_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find pages reachable by cross-reference from the manifest's pages, as further candidates for extraction."""
    page_text, manifest = read_landed_tables(spark, folder, "page_text", "manifest")
    return pages.find_reachable_pages(
        page_text, filter_listed_pages(page_text.select(*PAGE_KEY), manifest)
    )


def match_topic_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Match each page to the topics whose keywords it contains."""
    page_text, topic_spec = read_landed_tables(spark, folder, "page_text", "topic_spec")
    return topics.match_page_topics(page_text, topics.Topics(topic_spec))


def suggest_topic_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most distinctive words on each topic's listed pages as keyword candidates."""
    return topics.find_distinctive_words(
        *read_landed_tables(spark, folder, "page_text", "manifest", "topic_spec")
    )


def document_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count pages per document to identify documents that are incompletely ingested or mostly scanned images."""
    return pages.compute_page_counts(
        *read_landed_tables(spark, folder, "report_files", "page_text")
    )


def trace_amendment_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each document to the root of its amendment chain and the latest file that shares that root."""
    return resolve_amendment_families(landed(spark, folder, "report_files"))
