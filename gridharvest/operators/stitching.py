"""Stitch multi-page tables, which are parsed as separate grids with a repeated header."""

from pyspark.sql import DataFrame

from gridharvest.functions.expressions import over
from gridharvest.functions.pages import page_number
from gridharvest.operators.cascade import TABLES_PER_CHUNK
from gridharvest.operators.grids import get_grid_layouts, filter_grids_with_body
from gridharvest.sources.tables import BLOCK_KEY, GRID_KEY
from gridharvest.workspace import checkpointed

_PARSER_CALL_KEY = [*BLOCK_KEY, "engine"]


def continued_tables(
    grids: DataFrame, stack_tables: int = TABLES_PER_CHUNK
) -> DataFrame:
    """Chain each grid to the preceding grid if that one is on the previous page and has the same labels.

    Grids are first chained within chunks of `stack_tables` tables in a block. Only a chunk's first and last
    chains can cross its boundaries, so a second pass applies the same rule to just those across the whole block.
    """
    chunk_key = [*_PARSER_CALL_KEY, "stack"]
    segments = filter_grids_with_body(get_grid_layouts(grids)).selectExpr(
        *GRID_KEY,
        f"table_idx div {stack_tables} AS stack",
        "labels",
        f"{page_number('source_page')} AS page",
        "1 AS n_pages",
        "body_rows AS n_rows",
    )
    chunk_chains = checkpointed(
        _chain_adjacent_segments(segments, chunk_key).selectExpr(
            "*",
            f"table_idx IN (min(table_idx) {over(*chunk_key)}, max(chain_start) {over(*chunk_key)}) AS starts_end_chain",
        )
    )
    boundary_chains = chunk_chains.filter("starts_end_chain").selectExpr(
        *GRID_KEY,
        "stack",
        "labels",
        "page",
        "chain_pages AS n_pages",
        "chain_rows AS n_rows",
    )
    merged_chains = _chain_adjacent_segments(
        boundary_chains, _PARSER_CALL_KEY, "before.stack < stack"
    ).filter("chain_pages > n_pages")
    chain_updates = merged_chains.selectExpr(
        *_PARSER_CALL_KEY,
        "table_idx AS chain_start",
        "struct(chain_start, chain_pages, pages_before, rows_before) AS longer",
    )
    return chunk_chains.join(
        chain_updates, [*_PARSER_CALL_KEY, "chain_start"], "left"
    ).selectExpr(
        *GRID_KEY,
        "coalesce(longer.chain_start, chain_start) AS first_table_idx",
        "int(coalesce(longer.pages_before, 0) + pages_before + 1) AS piece_no",
        "int(coalesce(longer.chain_pages, chain_pages)) AS n_pieces",
        "coalesce(longer.rows_before, 0) + rows_before AS rows_before",
    )


def _chain_adjacent_segments(
    segments: DataFrame, partition_cols: list[str], adjacency_condition: str = "true"
) -> DataFrame:
    """Add each segment's chain start, plus the chain's totals and the segment's offsets in `n_pages` and `n_rows`."""
    ordered_window = over(*partition_cols, order="table_idx")
    is_continuation = f"{adjacency_condition} AND before.page + before.n_pages = page AND before.labels = labels"
    running_window = over(*partition_cols, "chain_start", order="table_idx")
    chain_window = over(*partition_cols, "chain_start")
    return (
        segments.selectExpr(
            "*", f"lag(struct(stack, page, n_pages, labels)) {ordered_window} AS before"
        )
        .selectExpr(
            "* EXCEPT (before)",
            f"max(IF({is_continuation}, NULL, table_idx)) {ordered_window} AS chain_start",
        )
        .selectExpr(
            "*",
            f"sum(n_pages) {running_window} - n_pages AS pages_before",
            f"sum(n_rows) {running_window} - n_rows AS rows_before",
            f"sum(n_pages) {chain_window} AS chain_pages",
            f"sum(n_rows) {chain_window} AS chain_rows",
        )
    )
