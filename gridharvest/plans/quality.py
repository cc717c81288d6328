"""Data quality reports on an extraction run and its upstream parsers. These reports don't publish any data."""

from pyspark.sql import DataFrame, SparkSession

from gridharvest.operators import engines, quality
from gridharvest.operators.cascade import TABLE_SUMMARY_COLUMNS, build_table_inventory
from gridharvest.operators.facts import get_current_facts
from gridharvest.operators.lost_figures import find_unextracted_numbers
from gridharvest.operators.topics import Topics
from gridharvest.plans.inputs import landed, read_landed_grids, read_landed_tables
from gridharvest.plans.run import ExtractionRun
from gridharvest.session import use_large_bloom_filters
from gridharvest.workspace import run_concurrently


def choose_block_tables(spark: SparkSession, folder: str) -> DataFrame:
    """List the tables selected for each block of the unmodified manifest, with their page, size and engine."""
    return build_table_inventory(
        ExtractionRun(spark, folder, year=None, content=TABLE_SUMMARY_COLUMNS).tables
    )


def run_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """List a run's warnings: skipped rows, parser errors, retries, text fallbacks and blocks without tables."""
    return ExtractionRun(spark, folder, content=TABLE_SUMMARY_COLUMNS).events(
        landed(spark, folder, "engine_attempts")
    )


def manifest_todo_list(spark: SparkSession, folder: str) -> DataFrame:
    """List the entries that still need a manual lookup after the manifest has been extended from overviews."""
    return ExtractionRun(spark, folder).todo


def qa_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count dataset rows by year and category."""
    return quality.count_rows_by_year_and_category(ExtractionRun(spark, folder).dataset)


def qa_duplicate_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Find indicator names that are duplicated within a year, along with their scopes."""
    return quality.find_duplicate_kpis(ExtractionRun(spark, folder).dataset)


def qa_pages_processed(spark: SparkSession, folder: str) -> DataFrame:
    """List the page numbers processed by a run."""
    return quality.summarize_processed_pages(ExtractionRun(spark, folder).blocks)


def qa_tables_extracted(spark: SparkSession, folder: str) -> DataFrame:
    """List every table selected by a run with its page, size and engine, even if it yields no dataset rows."""
    return build_table_inventory(
        ExtractionRun(spark, folder, content=TABLE_SUMMARY_COLUMNS).tables
    )


def qa_sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of ten dataset rows for manual review against the source documents."""
    return quality.sample_rows(ExtractionRun(spark, folder).dataset)


def conflicting_kpi_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find indicators with conflicting values for the same name, unit and scope within a document."""
    return quality.find_conflicting_values(ExtractionRun(spark, folder).dataset)


def flag_implausible_values(spark: SparkSession, folder: str) -> DataFrame:
    """Flag newly extracted values far outside their indicator's historical range for priority review."""
    facts = get_current_facts(landed(spark, folder, "published_kpis"))
    return quality.find_implausible_values(ExtractionRun(spark, folder).dataset, facts)


def trace_lost_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Find numbers in the listed tables that a run fails to publish as numeric values, with the reason for each."""
    run = ExtractionRun(spark, folder)
    grids, blocks = run_concurrently(spark, lambda: run.grids, lambda: run.blocks)
    with use_large_bloom_filters(spark):
        return find_unextracted_numbers(grids, blocks, run.raw_cells)


def topic_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Show whether values were extracted for each report and topic and, if not, at which stage they were lost."""
    run = ExtractionRun(spark, folder)
    return quality.compute_extraction_coverage(
        run.dataset, run.manifest, run.report_files, run.topics
    )


def unlisted_table_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Find pages that have usable tables but are missing from the manifest, with suggested topics."""
    manifest, page_text, topic_spec = read_landed_tables(
        spark, folder, "manifest", "page_text", "topic_spec"
    )
    return quality.find_unlisted_tables(
        read_landed_grids(spark, folder), manifest, page_text, Topics(topic_spec)
    )


def engine_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize failures, run time and usable grid counts per issuer and parser."""
    attempts, report_files = read_landed_tables(
        spark, folder, "engine_attempts", "report_files"
    )
    return engines.compute_parser_stats_per_issuer(
        attempts, report_files, read_landed_grids(spark, folder)
    )


def engine_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement between the two table parsers on each page that both processed."""
    return engines.compute_parser_agreement_per_page(landed(spark, folder, "raw_cells"))
