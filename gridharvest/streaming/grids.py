"""Streaming jobs that rebuild a grid whenever more of its cells arrive.

Cells are appended to an indexed log rather than the state store, and each micro-batch rebuilds only the affected grids.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gridharvest.functions.expressions import once
from gridharvest.functions.numbers import is_number_like
from gridharvest.functions.text import clean_text
from gridharvest.operators.cascade import winning_engines
from gridharvest.operators.grids import BAND_ROWS, build_grids, get_grid_layouts
from gridharvest.operators.unpivot import unpivot
from gridharvest.sinks.keyed_table import KeyedTable
from gridharvest.sources.tables import CELL_KEY, GRID_KEY
from gridharvest.streaming.indexed_log import IndexedLog
from gridharvest.streaming.live_table import LiveTable


def live_indicators(
    raw_cells: DataFrame, folder: str, band_rows: int = BAND_ROWS
) -> LiveTable:
    """Maintain the unpivoted rows of every grid. Late-arriving cells replace all of a grid's rows, possibly with none."""
    cells_df = raw_cells.select(*CELL_KEY, "source_page", "text")
    return _build_grid_live_table(
        cells_df,
        folder,
        band_rows,
        lambda grids_df, changed_keys_df: unpivot(grids_df, *GRID_KEY),
    )


def live_block_engines(
    raw_cells: DataFrame, folder: str, band_rows: int = BAND_ROWS
) -> LiveTable:
    """Maintain the engine currently selected for each block, based on the persisted body size of every grid.

    Body size depends only on which cells are empty or numeric, so only a placeholder for each cell's type is logged.
    """

    def compute_body_sizes(
        grids_df: DataFrame, changed_keys_df: DataFrame
    ) -> DataFrame:
        # Add zero-size rows so that a block is retained even if none of its grids contains text.
        return (
            get_grid_layouts(grids_df)
            .selectExpr(*GRID_KEY, "body_rows")
            .union(changed_keys_df.selectExpr(*GRID_KEY, "0"))
        )

    placeholder_expr = f"CASE WHEN text = '' THEN '' WHEN {is_number_like('text')} THEN '0' ELSE 'x' END"
    cleaned_df = raw_cells.selectExpr(*CELL_KEY, once(text=clean_text("text")))
    cells_df = cleaned_df.selectExpr(
        *CELL_KEY, "'' AS source_page", f"{placeholder_expr} AS text"
    )
    return _build_grid_live_table(
        cells_df, folder, band_rows, compute_body_sizes, view=winning_engines
    )


def _build_grid_live_table(
    cells_df: DataFrame,
    folder: str,
    band_rows: int,
    transform: Callable[[DataFrame, DataFrame], DataFrame],
    **options,
) -> LiveTable:
    log = IndexedLog(cells_df, f"{folder}/cells", GRID_KEY)

    def process_batch(table: KeyedTable, batch: DataFrame, batch_id: int) -> None:
        changed_keys_df, logged_df = log.append(batch, batch_id)
        table.replace(
            transform(build_grids(logged_df, band_rows), changed_keys_df),
            cleared=changed_keys_df,
            version=batch_id,
        )

    return LiveTable(log.entries, folder, GRID_KEY, process_batch, **options)
