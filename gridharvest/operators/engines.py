"""Performance and agreement metrics for the table parsers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridharvest.functions.expressions import aliased_columns, quoted
from gridharvest.operators.cells import clean_non_empty_cells
from gridharvest.operators.grids import get_grid_layouts, filter_grids_with_body
from gridharvest.operators.scaling import (
    attach,
    with_global_row_number,
    compute_sorted_group_stats,
)
from gridharvest.sources.tables import BLOCK_KEY, LATTICE, STREAM


def compute_parser_stats_per_issuer(
    attempts: DataFrame, report_files: DataFrame, grids: DataFrame
) -> DataFrame:
    """Compute attempts, errors, median duration, blocks attempted and usable grids per issuer and parser."""
    keys = ["issuer_id", "engine"]
    issuer_attempts = (
        attempts.select("attempt_id", *BLOCK_KEY, "engine", "status", "duration_ms")
        .distinct()
        .join(report_files.select("doc", "issuer_id"), "doc")
    )
    sort_columns = [*keys, "duration_ms", "attempt_id"]
    ranked_durations = with_global_row_number(
        issuer_attempts.filter("duration_ms IS NOT NULL").select(*sort_columns),
        sort_columns,
        "place",
    )
    medians = compute_sorted_group_stats(
        ranked_durations, keys, "duration_ms", "place"
    ).selectExpr(*keys, "median AS median_ms")

    grid_counts = (
        filter_grids_with_body(get_grid_layouts(grids))
        .groupBy(*BLOCK_KEY, "engine")
        .agg(*aliased_columns(n_grids="count(*)"))
    )
    totals = (
        issuer_attempts.groupBy(*BLOCK_KEY, "engine")
        .agg(
            *aliased_columns(
                issuer_id="min(issuer_id)",
                n_attempts="count(*)",
                n_errors="count_if(status = 'error')",
            )
        )
        .join(grid_counts, [*BLOCK_KEY, "engine"], "left")
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                n_attempts="sum(n_attempts)",
                n_errors="sum(n_errors)",
                n_blocks="count(*)",
                usable_blocks="count(n_grids)",
                usable_grids="coalesce(sum(n_grids), 0)",
            )
        )
    )
    return totals.join(medians, keys, "left").selectExpr(
        *keys,
        "n_attempts",
        "n_errors",
        "median_ms",
        "n_blocks",
        "usable_blocks",
        "usable_grids",
    )


def compute_parser_agreement_per_page(raw_cells: DataFrame) -> DataFrame:
    """Compute the multiset Jaccard similarity of the two parsers' cell texts for each page that both processed."""
    page_key = [*BLOCK_KEY, "source_page"]
    parser_cells = raw_cells.filter(col("engine").isin(LATTICE, STREAM))
    is_lattice = f"engine = {quoted(LATTICE)}"
    # Most pages are processed by only one parser, so filter them out before cleaning any text.
    has_both_parsers = f"bool_or({is_lattice}) AND bool_or(NOT {is_lattice})"
    shared_pages = (
        parser_cells.groupBy(*page_key)
        .agg(*aliased_columns(by_both=has_both_parsers))
        .filter("by_both")
    )
    return (
        clean_non_empty_cells(
            attach(parser_cells, shared_pages, page_key, "left_semi"), "source_page"
        )
        .groupBy(*page_key, "text")
        .agg(
            *aliased_columns(
                in_lattice=f"count_if({is_lattice})",
                in_stream=f"count_if(NOT {is_lattice})",
            )
        )
        .groupBy(*page_key)
        .agg(
            *aliased_columns(
                lattice_cells="sum(in_lattice)",
                stream_cells="sum(in_stream)",
                shared_cells="sum(least(in_lattice, in_stream))",
            )
        )
        .filter("lattice_cells > 0 AND stream_cells > 0")
        .selectExpr(
            "*",
            "shared_cells / (lattice_cells + stream_cells - shared_cells) AS agreement",
        )
    )
