"""Assemble individual cells into rectangular grids with a header, a body and a label column.

Cells are shuffled once, into *bands*: consecutive rows of one grid, aggregated into a single record.
A band has at most `BAND_ROWS` rows, and fewer in a wide grid, which bounds its cell count. Partial aggregation
before the shuffle deduplicates cells early and sends a grid's long composite key once instead of once
per cell. Nearly every grid fits in a single band and needs no further shuffle. A larger grid stays distributed
across many tasks, and its bands exchange only counts and top rows.

`build_grids` returns one record per band, with the grid key, the `band` number, and:

    rows, row_ids            the band's non-empty rows, padded to the grid's width, and their `row_idx`
    top                      the grid's first `TOP_ROWS` rows
    rows_before              the number of the grid's rows in earlier bands
    source_page              the grid's page
    col_ids, labels          `col_idx` and label of each non-empty column
    filled, worded           per-column counts of non-empty cells and of non-numeric cells
    n_rows, header_rows, body_rows
    kpi_col, kpi_score       the column that holds the indicator names, and its count of non-numeric body cells

Spark prunes the columns that no downstream step uses.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    flatten,
    monotonically_increasing_id,
)

from gridharvest.functions.expressions import (
    let,
    aliased_columns,
    count_occurrences,
    once,
)
from gridharvest.functions.numbers import is_number_like, looks_numeric
from gridharvest.functions.text import clean_text, join_distinct
from gridharvest.operators.scaling import attach
from gridharvest.sources.tables import CELL_KEY, GRID_KEY
from gridharvest.workspace import stored

BAND_ROWS, BAND_COLUMNS = 2048, 64
BAND_KEY = [*GRID_KEY, "band"]
MAX_HEADER_ROWS = 5
# Enough for the longest possible header plus the first body row.
TOP_ROWS = MAX_HEADER_ROWS + 1

# Split a band's sorted cells into one array per row, wherever `row_idx` changes.
_ROW_BOUNDARIES_EXPR = (
    "filter(sequence(0, size(ids)), i -> get(ids, i - 1) IS DISTINCT FROM get(ids, i))"
)
_ROW_CELLS_EXPR = "transform(slice(edges, 2, size(edges)), (stop, i) -> slice(cells, edges[i] + 1, stop - edges[i]))"
_SPARSE_ROWS_EXPR = let(
    "edges", let("ids", "cells.row_idx", _ROW_BOUNDARIES_EXPR), _ROW_CELLS_EXPR
)


def build_grids(
    raw_cells: DataFrame,
    band_rows: int = BAND_ROWS,
    wanted: Callable[[DataFrame], DataFrame] = lambda cells: cells,
) -> DataFrame:
    """Clean the cells and build every grid that contains text; see the module docstring for the output schema.

    Eagerly checks for large grids. On Parquet, that check reads little more than the file footers.
    `wanted` is an optional filter on the cells that selects which grids to build.
    """
    outside_band_columns = f"col_idx < 0 OR col_idx >= {BAND_COLUMNS}"
    overflow_cells = raw_cells.filter(
        f"row_idx < 0 OR row_idx >= {band_rows} OR {outside_band_columns}"
    )
    all_single_band = overflow_cells.isEmpty()
    cells = wanted(raw_cells)
    if all_single_band:
        summarized_bands = _summarize_single_band_grids(
            _group_cells_into_bands(cells, band_rows)
        )
    else:
        width_expr = f"{BAND_COLUMNS} + count(DISTINCT IF({outside_band_columns}, col_idx, NULL))"
        height_expr = f"greatest({band_rows * BAND_COLUMNS} div ({width_expr}), 1)"
        large_grids = stored(
            overflow_cells.groupBy(*GRID_KEY).agg(*aliased_columns(height=height_expr))
        )
        single_band_grids = _summarize_single_band_grids(
            _group_cells_into_bands(
                cells.join(large_grids, GRID_KEY, "left_anti"), band_rows
            )
        )
        summarized_bands = single_band_grids.unionByName(
            _summarize_multi_band_grids(
                stored(
                    _group_cells_into_bands(cells.join(large_grids, GRID_KEY), "height")
                )
            )
        )
    return _with_column_labels_and_scores(
        _with_header_row_count(_with_padded_rows(summarized_bands))
    )


def get_grid_layouts(grids: DataFrame) -> DataFrame:
    """Return one record per grid: its first band."""
    return grids.filter("rows_before = 0")


def filter_grids_with_body(grids: DataFrame) -> DataFrame:
    """Keep the grids with at least one body row; only these count as tables."""
    return grids.filter("body_rows > 0")


def materialize_bands_with_grid_id(grids: DataFrame, *columns: str) -> DataFrame:
    """Materialize the given `columns` of each band, with a surrogate key `grid` to shuffle on instead of the long grid key.

    The output retains the grid key and `rows_before`; `is_whole` flags the bands that contain their entire grid.
    """
    bands = grids.selectExpr(
        *GRID_KEY, "rows_before", "size(row_ids) = n_rows AS is_whole", *columns
    )
    bands = stored(bands.withColumn("grid", monotonically_increasing_id()))
    multi_band_grid_ids = (
        get_grid_layouts(bands).filter("NOT is_whole").select(*GRID_KEY, "grid")
    )
    return get_grid_layouts(bands).unionByName(
        stored(
            bands.filter("rows_before > 0")
            .drop("grid")
            .join(multi_band_grid_ids, GRID_KEY)
        )
    )


def explode_grid_rows(grids: DataFrame) -> DataFrame:
    """Return one record per grid row, with its `row_no` and `cells`."""
    # Bands are never empty; `posexplode_outer` just stops Spark from recomputing `rows` for an emptiness check.
    rows = grids.selectExpr("*", "posexplode_outer(rows) AS (row_no, cells)").drop(
        "rows"
    )
    return rows.withColumn("row_no", expr("rows_before + row_no"))


def explode_body_rows(grids: DataFrame) -> DataFrame:
    """Return the output of `explode_grid_rows` without the header rows."""
    return explode_grid_rows(grids).filter("row_no >= header_rows")


def _group_cells_into_bands(raw_cells: DataFrame, band_height: int | str) -> DataFrame:
    """Return one record per band with its distinct non-empty cells, cleaned and sorted by row and column."""
    cells = raw_cells.selectExpr(
        *CELL_KEY,
        "source_page",
        f"floor(row_idx / {band_height}) AS band",
        f"{clean_text('text')} AS text",
    )
    sorted_cells_expr = (
        "sort_array(collect_set(IF(text != '', struct(row_idx, col_idx, text), NULL)))"
    )
    return cells.groupBy(*BAND_KEY).agg(
        *aliased_columns(source_page="min(source_page)", cells=sorted_cells_expr)
    )


def _summarize_single_band_grids(bands: DataFrame) -> DataFrame:
    def count_per_column(col_indices_expr: str) -> str:
        return let(
            "found",
            col_indices_expr,
            f"transform(col_ids, id -> {count_occurrences('found', 'id')})",
        )

    bands_with_rows = (
        bands.selectExpr(*BAND_KEY, "source_page", once(cells="cells"))
        .filter("size(cells) > 0")
        .selectExpr(
            "*",
            f"{_SPARSE_ROWS_EXPR} AS rows",
            "sort_array(array_distinct(cells.col_idx)) AS col_ids",
        )
    )
    non_numeric_cells_expr = f"filter(cells, cell -> NOT {looks_numeric('cell.text')})"
    return bands_with_rows.selectExpr(
        "* EXCEPT (cells)",
        "0 AS rows_before",
        "size(rows) AS n_rows",
        f"slice(rows, 1, {TOP_ROWS}) AS top",
        f"{count_per_column('cells.col_idx')} AS filled",
        f"{count_per_column(non_numeric_cells_expr + '.col_idx')} AS worded",
    )


def _summarize_multi_band_grids(bands: DataFrame) -> DataFrame:
    column_stats = (
        bands.selectExpr(*GRID_KEY, "inline(cells)")
        .groupBy(*GRID_KEY, "col_idx")
        .agg(
            *aliased_columns(
                filled="int(count(*))",
                worded=f"int(count_if(NOT {looks_numeric('text')}))",
            )
        )
        .groupBy(*GRID_KEY)
        .agg(
            *aliased_columns(
                tally="sort_array(collect_list(struct(col_idx, filled, worded)))"
            )
        )
        .selectExpr(
            *GRID_KEY,
            "tally.col_idx AS col_ids",
            "tally.filled AS filled",
            "tally.worded AS worded",
        )
    )
    bands_with_rows = bands.selectExpr(
        *BAND_KEY, "source_page", f"{_SPARSE_ROWS_EXPR} AS rows"
    )
    running_window = Window.partitionBy(*GRID_KEY).orderBy("band")
    grid_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    leading_rows = collect_list(expr(f"IF(rows_before < {TOP_ROWS}, top, NULL)")).over(
        grid_window
    )
    band_summaries = (
        bands_with_rows.selectExpr(
            *BAND_KEY,
            "source_page",
            "size(rows) AS n_rows",
            f"slice(rows, 1, {TOP_ROWS}) AS top",
        )
        .withColumn(
            "rows_before",
            (F.sum("n_rows").over(running_window) - col("n_rows")).cast("int"),
        )
        .withColumns(
            {
                "source_page": F.min("source_page").over(grid_window),
                "n_rows": F.sum("n_rows").over(grid_window).cast("int"),
                "top": F.slice(flatten(leading_rows), 1, TOP_ROWS),
            }
        )
    )
    non_empty_bands = bands_with_rows.selectExpr(*BAND_KEY, "rows").filter(
        "size(rows) > 0"
    )
    return non_empty_bands.join(
        attach(band_summaries, column_stats, GRID_KEY), BAND_KEY
    )


def _with_padded_rows(summarized_bands: DataFrame) -> DataFrame:
    dense_row_expr = "transform(col_ids, id -> coalesce(get(line, int(array_position(line.col_idx, id)) - 1).text, ''))"
    pad_row_lambda = (
        f"line -> IF(size(line) = size(col_ids), line.text, {dense_row_expr})"
    )
    return summarized_bands.selectExpr(
        "* EXCEPT (rows, top)",
        "transform(rows, line -> line[0].row_idx) AS row_ids",
        f"transform(rows, {pad_row_lambda}) AS rows",
        f"transform(top, {pad_row_lambda}) AS top",
    )


def _with_header_row_count(grids: DataFrame) -> DataFrame:
    """Add `header_rows` and `body_rows`.

    The header ends before the first row in which at least two, and at least half, of the non-empty cells are numeric.
    """
    numeric_count_expr = f"size(filter(line, text -> {is_number_like('text')}))"
    is_data_row_lambda = (
        f"line -> 2 * {numeric_count_expr} >= greatest(4, size(array_remove(line, '')))"
    )
    header_rows_expr = let(
        "found",
        f"int(array_position(transform(slice(top, 1, {MAX_HEADER_ROWS}), {is_data_row_lambda}), true))",
        f"IF(found > 0, greatest(found - 1, 1), least({MAX_HEADER_ROWS}, n_rows))",
    )
    return grids.selectExpr("*", once(header_rows=header_rows_expr)).selectExpr(
        "*", "n_rows - header_rows AS body_rows"
    )


def _with_column_labels_and_scores(grids: DataFrame) -> DataFrame:
    """Label each column from its header cells, and pick the column with the most non-numeric body cells as `kpi_col`."""
    headings_expr = "transform(col_ids, (id, i) -> array_remove(transform(slice(top, 1, header_rows), line -> line[i]), ''))"
    label_lambda = f"(texts, i) -> IF(size(texts) > 0, {join_distinct('texts', ' ')}, concat('column_', i + 1))"
    non_numeric_header_count_expr = (
        f"size(filter(texts, text -> NOT {looks_numeric('text')}))"
    )
    score_lambda = f"(texts, i) -> IF(filled[i] > size(texts), worded[i] - {non_numeric_header_count_expr}, NULL)"
    return (
        grids.selectExpr("*", f"{headings_expr} AS headings")
        .selectExpr(
            "*",
            f"transform(headings, {label_lambda}) AS labels",
            f"transform(headings, {score_lambda}) AS scores",
        )
        .selectExpr(
            "* EXCEPT (headings, scores)",
            "coalesce(int(array_position(scores, array_max(scores))) - 1, 0) AS kpi_col",
            "array_max(scores) AS kpi_score",
        )
    )
