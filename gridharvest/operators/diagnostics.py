"""Report a run's warnings as queryable rows instead of console output."""

from pyspark.sql import DataFrame

from gridharvest.functions.expressions import aliased_columns, quoted
from gridharvest.functions.pages import is_unknown_page_list
from gridharvest.operators.grids import get_grid_layouts
from gridharvest.operators.manifest import BLOCK_POSITION_COLUMNS, fill_null_fields
from gridharvest.operators.scaling import attach
from gridharvest.sources.tables import BLOCK_KEY, LATTICE, STREAM

FAILURE_SCHEMA = (
    "manifest_pos bigint, block_pos int, engine string, doc string, page_block string, n_attempts bigint, "
    "cause string, error_text string, rescued_by string"
)


def build_skipped_row_events(manifest: DataFrame, report_files: DataFrame) -> DataFrame:
    """Return an event for each manifest row whose document is missing or whose pages are still unknown."""
    code_expr = f"CASE WHEN doc_exists IS NULL THEN 'MISSING_DOC' WHEN {is_unknown_page_list('pages')} THEN 'PAGES_TODO' END"
    return (
        fill_null_fields(manifest)
        .join(
            report_files.selectExpr("doc AS pdf_path", "true AS doc_exists"),
            "pdf_path",
            "left",
        )
        .selectExpr(
            "manifest_pos",
            "0 AS block_pos",
            f"{code_expr} AS code",
            "pdf_path AS doc",
            "'' AS page_block",
        )
        .filter("code IS NOT NULL")
    )


def build_block_events(
    tables: DataFrame, blocks: DataFrame, attempts: DataFrame | None = None
) -> DataFrame:
    """Return an event for each fallback step a block took in the parser cascade.

    If parser `attempts` are given, each step that failed with an error also gets an error event.
    """
    outcomes = _find_lattice_fallback_blocks(tables, blocks)
    stream_failed = f"rescued_by IS DISTINCT FROM {quoted(STREAM)}"
    event_conditions = {
        "RETRY_STREAM": "true",
        "TEXT_FALLBACK": stream_failed,
        "NO_TABLES": "rescued_by IS NULL",
    }
    if attempts is not None:
        outcomes = attach(outcomes, _get_latest_statuses(attempts), BLOCK_KEY, "left")
        event_conditions["LATTICE_ERROR"] = "lattice_status = 'error'"
        event_conditions["STREAM_ERROR"] = (
            f"{stream_failed} AND stream_status = 'error'"
        )
    code_exprs = ", ".join(
        f"IF({condition}, '{code}', NULL)"
        for code, condition in event_conditions.items()
    )
    return outcomes.selectExpr(
        *BLOCK_POSITION_COLUMNS, f"explode(array({code_exprs})) AS code", *BLOCK_KEY
    ).filter("code IS NOT NULL")


def find_parser_failures(
    tables: DataFrame, blocks: DataFrame, raw_cells: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Return one row per block and required parser that produced no usable tables, with the `cause` and fallback engine.

    Only the latest attempt can count as a crash. If it didn't crash and cells were ingested, no grid had body rows.
    """
    call_key = [*BLOCK_KEY, "engine"]
    failed_engines_expr = f"IF(rescued_by <=> {quoted(STREAM)}, array({quoted(LATTICE)}), array({quoted(LATTICE, STREAM)}))"
    failures = _find_lattice_fallback_blocks(tables, blocks).selectExpr(
        "*", f"explode({failed_engines_expr}) AS engine"
    )
    latest_attempt_expr = (
        "max_by(struct(status, error_text), struct(started_at, attempt_id))"
    )
    attempt_stats = attempts.groupBy(*call_key).agg(
        *aliased_columns(
            n_attempts="count(DISTINCT attempt_id)", latest=latest_attempt_expr
        )
    )
    calls_with_cells = raw_cells.groupBy(*call_key).agg(
        *aliased_columns(has_cells="true")
    )
    cause_expr = """CASE
        WHEN latest.status = 'error' THEN 'CRASHED'
        WHEN has_cells THEN 'NO_BODY'
        WHEN latest IS NULL THEN 'NOT_TRIED'
        ELSE 'NOTHING_FOUND' END"""
    return attach(
        attach(failures, attempt_stats, call_key, "left"),
        calls_with_cells,
        call_key,
        "left",
    ).selectExpr(
        *BLOCK_POSITION_COLUMNS,
        "engine",
        *BLOCK_KEY,
        "coalesce(n_attempts, 0) AS n_attempts",
        f"{cause_expr} AS cause",
        "IF(latest.status = 'error', latest.error_text, NULL) AS error_text",
        "rescued_by",
    )


def _find_lattice_fallback_blocks(tables: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the blocks without lattice tables. `rescued_by` is the fallback engine used, or null if there was none."""
    selected_engines = (
        get_grid_layouts(tables)
        .filter("table_no = 1")
        .selectExpr(*BLOCK_POSITION_COLUMNS, "engine AS rescued_by")
    )
    return blocks.join(selected_engines, BLOCK_POSITION_COLUMNS, "left").filter(
        f"rescued_by IS DISTINCT FROM {quoted(LATTICE)}"
    )


def _get_latest_statuses(attempts: DataFrame) -> DataFrame:
    def latest_status(engine: str) -> str:
        return f"max_by(status, struct(started_at, attempt_id)) FILTER (WHERE engine = {quoted(engine)})"

    return attempts.groupBy(*BLOCK_KEY).agg(
        *aliased_columns(
            lattice_status=latest_status(LATTICE), stream_status=latest_status(STREAM)
        )
    )
