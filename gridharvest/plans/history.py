"""Jobs that load and maintain the history of published datasets.

Each job takes an optional `output` folder, which defaults to a new folder in the shared workspace.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gridharvest.functions.expressions import aliased_columns
from gridharvest.operators import facts
from gridharvest.operators.cascade import select_tables
from gridharvest.operators.dataset import to_published_schema, build_kpi_rows
from gridharvest.operators.scaling import build_range_predicates
from gridharvest.plans.inputs import landed
from gridharvest.plans.run import ExtractionRun
from gridharvest.session import tune_session
from gridharvest.sinks.keyed_table import KeyedTable
from gridharvest.sinks.quarantine import write_with_quarantine
from gridharvest.sources.tables import PUBLISHED_FIELDS, read_validated_table
from gridharvest.workspace import new_temp_path, run_concurrently

ISSUER_YEAR_KEY = ["issuer_id", "year"]
FACT_DETAIL_COLUMNS = [
    "pillar",
    "category",
    "value_num",
    "value_text",
    "row_id",
    "published_at",
]


def import_published_kpis(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load string-typed published rows into a typed table, quarantining invalid rows with their original values."""
    published = read_validated_table(
        tune_session(spark), folder, "published_kpis", PUBLISHED_FIELDS
    ).distinct()
    is_loaded = f"status = '{facts.LOADED}'"
    original_row_expr = (
        f"IF({is_loaded}, NULL, struct({', '.join(PUBLISHED_FIELDS)})) AS original"
    )
    typed_rows = facts.cast_published_rows(
        facts.with_load_status(published), "status", original_row_expr
    )
    written = write_with_quarantine(
        typed_rows, is_loaded, output or new_temp_path(spark, "import"), "imported_kpis"
    )
    return written.selectExpr(
        "row_id",
        "issuer_id",
        "status",
        "year",
        *facts.INDICATOR_KEY,
        "scope_boundary",
        "value_num",
        "value_text",
    )


def merge_publications(table: KeyedTable, published: DataFrame) -> None:
    """Upsert a batch of published rows into a fact table. Existing facts are only overwritten by newer versions."""
    incoming = facts.get_latest_records(
        facts.get_valid_rows(published), facts.FACT_KEY, *FACT_DETAIL_COLUMNS
    )
    table.replace(
        facts.filter_new_or_updated(incoming, table.read())
        if table.exists()
        else incoming
    )


def upsert_kpi_facts(
    spark: SparkSession, folder: str, output: str | None = None, loads: int = 2
) -> DataFrame:
    """Build the table of current facts by upserting the published rows in batches, in load order."""
    published = landed(spark, folder, "published_kpis")
    table = KeyedTable(spark, output or new_temp_path(spark, "facts"), facts.FACT_KEY)
    for batch_predicate in build_range_predicates(published, "row_id", loads):
        merge_publications(table, published.filter(batch_predicate))
    return table.read()


def refresh_published_years(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge a new extraction into the history table and return the outcome for each issuer and year.

    Re-extracted years are fully overwritten; other years are not rewritten. If the history table
    doesn't exist yet, it is seeded from the published rows.
    """
    history = KeyedTable(
        spark, output or new_temp_path(spark, "history"), ISSUER_YEAR_KEY
    )
    run = ExtractionRun(spark, folder)

    def read_or_seed_history() -> DataFrame:
        if not history.exists():
            published = (
                landed(spark, folder, "published_kpis").distinct().fillna({"year": ""})
            )
            history.replace(published.selectExpr("issuer_id", *PUBLISHED_FIELDS))
        return history.read()

    before, blocks, candidates = run_concurrently(
        spark, read_or_seed_history, lambda: run.blocks, lambda: run.candidates
    )
    # Join the issuer ID onto the work list before each block is exploded into many rows.
    tables = select_tables(
        blocks.join(run.report_files.select("doc", "issuer_id"), "doc"),
        candidates,
        run.page_text,
    )
    extracted = build_kpi_rows(tables, "issuer_id")
    version = history.replace(to_published_schema(extracted, "issuer_id"))

    stages = {
        "before": before,
        "new": history.written(version),
        "after": history.read(),
    }
    tagged_dfs = [
        df.selectExpr(*ISSUER_YEAR_KEY, f"'{stage}' AS stage")
        for stage, df in stages.items()
    ]
    outcome_expr = """CASE
        WHEN NOT any(stage = 'new') THEN 'kept'
        WHEN any(stage = 'before') THEN 'replaced'
        ELSE 'added' END"""
    agg_cols = aliased_columns(
        rows_before="count_if(stage = 'before')",
        rows_after="count_if(stage = 'after')",
        outcome=outcome_expr,
    )
    return reduce(DataFrame.union, tagged_dfs).groupBy(*ISSUER_YEAR_KEY).agg(*agg_cols)
