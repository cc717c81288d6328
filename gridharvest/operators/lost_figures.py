"""Reconcile the manifest's tables with the dataset by finding numeric cells that were not extracted as numbers."""

from pyspark.sql import DataFrame

from gridharvest.functions.expressions import aliased_columns, once, quoted
from gridharvest.functions.numbers import CALENDAR_YEAR, looks_numeric, parse_numeral
from gridharvest.functions.text import full_match
from gridharvest.operators.scaling import attach
from gridharvest.sources.tables import BLOCK_KEY, CELL_KEY, GRID_KEY, LATTICE, STREAM
from gridharvest.workspace import stored

_LAYOUT_COLUMNS = [
    "rows",
    "row_ids",
    "col_ids",
    "rows_before",
    "header_rows",
    "body_rows",
    "kpi_col",
]
_REASON_EXPR = f"""CASE
    WHEN NOT {looks_numeric('text')} THEN NULL
    WHEN rows_before + i < header_rows AND {full_match('text', CALENDAR_YEAR)} THEN NULL
    WHEN body_rows = 0 THEN 'NO_BODY'
    WHEN rows_before + i < header_rows THEN 'IN_HEADER'
    WHEN j = kpi_col AND size(line) > 1 THEN 'AS_LABEL'
    WHEN line[kpi_col] = '' THEN 'NO_LABEL'
    WHEN {parse_numeral('text')} IS NULL THEN 'UNREADABLE' END"""
_CELL_EXPR = f"struct(row_ids[i] AS row_idx, col_ids[j] AS col_idx, text AS clean_text, {_REASON_EXPR} AS reason)"
_CELLS_EXPR = (
    f"flatten(transform(rows, (line, i) -> transform(line, (text, j) -> {_CELL_EXPR})))"
)
# A tile is 8x8 cells, so any subset of its cells fits in a 64-bit bitmask.
_TILE_KEY_EXPRS = {
    "tile_row": "shiftright(row_idx, 3)",
    "tile_col": "shiftright(col_idx, 3)",
}
_TILE_BIT_EXPR = "shiftleft(1L, 8 * (row_idx & 7) + (col_idx & 7))"


def find_unextracted_numbers(
    grids: DataFrame, blocks: DataFrame, raw_cells: DataFrame
) -> DataFrame:
    """Return the cells in the blocks' grids that look numeric but yield no number, with the first matching `reason`:

        NO_BODY      the grid has only header rows
        IN_HEADER    the cell is in a header row and is not a bare year
        AS_LABEL     the cell is in the column detected as holding the indicator names
        NO_LABEL     the cell's row has no label
        UNREADABLE   the text cannot be parsed as a number, e.g. "1.234.567"

    If a block uses one parser's tables, only that parser's grids are reported; otherwise both parsers' grids are.
    Cells are classified within their band, without a shuffle, so only the unextracted ones are passed downstream.
    """
    parser_grids = grids.filter(f"engine IN ({quoted(LATTICE, STREAM)})")
    bands = parser_grids.selectExpr(
        *GRID_KEY, once(**dict(zip(_LAYOUT_COLUMNS, _LAYOUT_COLUMNS)))
    )
    unextracted_expr = f"filter({_CELLS_EXPR}, cell -> cell.reason IS NOT NULL) AS lost"
    classified_bands = stored(
        bands.selectExpr(*GRID_KEY, "body_rows > 0 AS has_body", unextracted_expr)
    )
    # The parser names sort in priority order, so `min` selects the preferred one.
    selected_engines = (
        classified_bands.groupBy(*BLOCK_KEY)
        .agg(*aliased_columns(taken="min(IF(has_body, engine, NULL))"))
        .join(blocks, BLOCK_KEY, "left_semi")
    )
    unextracted_cells = (
        attach(classified_bands.filter("size(lost) > 0"), selected_engines, BLOCK_KEY)
        .filter("taken IS NULL OR taken = engine")
        .selectExpr(*GRID_KEY, "inline(lost)")
    )
    # A grid records a single `source_page`, but its cells may each have a different one.
    page_bitmasks = raw_cells.groupBy(
        *GRID_KEY, *aliased_columns(**_TILE_KEY_EXPRS), "source_page"
    ).agg(*aliased_columns(cells=f"bit_or({_TILE_BIT_EXPR})"))
    return (
        unextracted_cells.select("*", *aliased_columns(**_TILE_KEY_EXPRS))
        .join(page_bitmasks, [*GRID_KEY, *_TILE_KEY_EXPRS])
        .filter(f"(cells & {_TILE_BIT_EXPR}) != 0")
        .select(*CELL_KEY, "source_page", "clean_text", "reason")
    )
