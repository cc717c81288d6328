"""Select the tables for each page block, in fallback order: lattice (ruled), stream (unruled), then plain page text."""

from pyspark.sql import DataFrame

from gridharvest.functions.expressions import aliased_columns, once, over, quoted
from gridharvest.operators.grids import (
    BAND_KEY,
    get_grid_layouts,
    filter_grids_with_body,
)
from gridharvest.operators.manifest import BLOCK_POSITION_COLUMNS
from gridharvest.operators.page_ranges import join_on_page_ranges
from gridharvest.operators.text_tables import build_single_column_tables
from gridharvest.sources.tables import BLOCK_KEY, LATTICE, PAGE_KEY, STREAM, TEXT
from gridharvest.workspace import BucketedTable, checkpointed

TABLE_POSITION_COLUMNS = [*BLOCK_POSITION_COLUMNS, "table_no"]
# Table selection needs only the summary columns; extraction needs the content columns.
TABLE_SUMMARY_COLUMNS = ["source_page", "body_rows", "rows_before"]
TABLE_CONTENT_COLUMNS = [
    *TABLE_SUMMARY_COLUMNS,
    "labels",
    "kpi_col",
    "header_rows",
    "rows",
]
# A block's tables are ranked in chunks of this size, so that very large blocks don't cause skew.
TABLES_PER_CHUNK = 4096
# Maximum rows per band when sorting; roughly the length of a typical table.
SORTED_BAND_ROWS = 16

# Safe delimiters: text cleaning replaces them with spaces, so they never occur in a cell or label.
_BETWEEN_CELLS = quoted("\x1f")
_BETWEEN_ROWS = quoted("\x1e")


class CandidateTables:
    """Candidate tables for page blocks, projected to their key and `content` columns and bucketed by band.

    Bucketing reuses existing shuffles: grid layout for cells, and page deduplication for page text.
    Neither needs another shuffle to be joined to the blocks.
    """

    def __init__(self, grids: DataFrame, content: list[str] = TABLE_CONTENT_COLUMNS):
        self._buckets = BucketedTable(grids.sparkSession, BAND_KEY)
        usable_grids = filter_grids_with_body(grids).filter(
            f"engine IN ({quoted(LATTICE, STREAM)})"
        )
        self.of_parsers = self._buckets.add(
            usable_grids.selectExpr(*BAND_KEY, *content)
        )

    def add_fallbacks(self, blocks: DataFrame, page_text: DataFrame) -> DataFrame:
        """Append the output of `build_fallback_tables` for `blocks` and return all candidates. Call only once."""
        return self._buckets.add(
            build_fallback_tables(blocks, self.of_parsers, page_text)
        )


def build_fallback_tables(
    blocks: DataFrame, candidates: DataFrame, page_text: DataFrame
) -> DataFrame:
    """Build candidate tables from page text for blocks with no other candidates. Only those blocks' pages are shuffled.

    Each table is a single band whose band number is the page number.
    """
    blocks_without_grids = (
        blocks.selectExpr(*BLOCK_KEY)
        .join(candidates, BLOCK_KEY, "left_anti")
        .distinct()
    )
    pages = (
        join_on_page_ranges(
            page_text.selectExpr(*PAGE_KEY, "text"), blocks_without_grids, "page_block"
        )
        # Spark would drop plain literals from the shuffle key, which must match the bucketing key.
        .selectExpr(
            *BLOCK_KEY,
            once(engine=quoted(TEXT), table_idx="0"),
            "page_no AS band",
            "text",
        )
        .groupBy(*BAND_KEY)
        .agg(*aliased_columns(text="first(text)"))
    )
    return build_single_column_tables(
        pages.selectExpr("* EXCEPT (engine)", "band AS page_no")
    ).selectExpr(*candidates.columns)


def select_tables(
    blocks: DataFrame,
    candidates: CandidateTables,
    page_text: DataFrame,
    stack_tables: int = TABLES_PER_CHUNK,
) -> DataFrame:
    """Join each block to the bands of its selected tables, numbered by `table_no`.

    Selection runs on keys only; the result is then joined back to the bucketed cell data.
    """
    all_candidates = candidates.add_fallbacks(blocks, page_text)
    table_order = f"IF(engine = {quoted(TEXT)}, band, table_idx)"
    band_keys = all_candidates.selectExpr(
        *BAND_KEY,
        "rows_before",
        f"{table_order} AS turn",
        f"{table_order} div {stack_tables} AS stack",
    )
    chunk_key = [*BLOCK_KEY, "engine", "stack"]
    priority_window = over(
        *BLOCK_KEY,
        order=f"array_position(array({quoted(LATTICE, STREAM, TEXT)}), engine), stack",
    )
    selected_chunks = (
        get_grid_layouts(band_keys)
        .groupBy(*chunk_key)
        .count()
        .selectExpr(
            *chunk_key,
            f"first(engine) {priority_window} AS best",
            f"sum(count) {priority_window} - count AS tables_before",
        )
        .filter("engine = best")
    )
    ranked = band_keys.selectExpr(
        *BAND_KEY, "stack", f"dense_rank() {over(*chunk_key, order='turn')} AS place"
    )
    numbered = ranked.join(selected_chunks, chunk_key).selectExpr(
        *BAND_KEY, "int(tables_before) + place AS table_no"
    )
    selected_bands = blocks.join(numbered, BLOCK_KEY)
    # Force a sort-merge join: broadcasting the cells would leave all downstream work to the few tasks that ran the selection.
    content_columns = [
        column for column in all_candidates.columns if column not in BAND_KEY
    ]
    return selected_bands.join(all_candidates.hint("merge"), BAND_KEY).selectExpr(
        *blocks.columns, "table_no", "engine", *content_columns
    )


def sort_in_document_order(tables: DataFrame, keep: bool = False) -> DataFrame:
    """Sort the selected tables by manifest row, block, table and band.

    Range partitioning balances tasks by record count, so long bands are split first to avoid skew. If `keep` is set,
    the sorted tables are checkpointed while their cells are still serialized.
    """
    split_bands = tables.selectExpr(
        "*", f"explode(sequence(0, size(rows) - 1, {SORTED_BAND_ROWS})) AS skipped"
    ).selectExpr(
        "* EXCEPT (rows_before, rows, skipped)",
        "rows_before + skipped AS rows_before",
        f"slice(rows, skipped + 1, {SORTED_BAND_ROWS}) AS rows",
    )
    sorted_bands = _serialize_cells(split_bands).orderBy(
        *TABLE_POSITION_COLUMNS, "rows_before"
    )
    return _deserialize_cells(checkpointed(sorted_bands) if keep else sorted_bands)


def repartition_by_year_and_topic(tables: DataFrame) -> DataFrame:
    """Rebalance the selected tables so that each year and topic spans as few partitions as its size allows."""
    return _deserialize_cells(
        _serialize_cells(tables).hint("rebalance", "year", "table_name")
    )


def build_table_inventory(tables: DataFrame) -> DataFrame:
    """Return one row per selected table with its page, row count and parser engine."""
    return get_grid_layouts(tables).selectExpr(
        *TABLE_POSITION_COLUMNS,
        "doc",
        "table_name",
        "engine",
        "source_page",
        "body_rows",
    )


def winning_engines(grid_sizes: DataFrame) -> DataFrame:
    """Return the engine that would be selected for each block, given one row per grid with its `body_rows`."""

    def engine_stats_expr(engine: str) -> str:
        is_usable = f"engine = {quoted(engine)} AND body_rows > 0"
        aggregates = f"count_if({is_usable}) AS n_grids, sum(IF({is_usable}, body_rows, 0)) AS body_rows"
        return f"struct({quoted(engine)} AS engine, {aggregates})"

    fallback_expr = f"struct({quoted(TEXT)} AS engine, 0L AS n_grids, 0L AS body_rows)"
    winner_expr = f"CASE WHEN ruled.n_grids > 0 THEN ruled WHEN unruled.n_grids > 0 THEN unruled ELSE {fallback_expr} END"
    stats = grid_sizes.groupBy(*BLOCK_KEY).agg(
        *aliased_columns(
            ruled=engine_stats_expr(LATTICE), unruled=engine_stats_expr(STREAM)
        )
    )
    return stats.selectExpr(*BLOCK_KEY, f"{winner_expr} AS winner").select(
        *BLOCK_KEY, "winner.*"
    )


def _serialize_cells(tables: DataFrame) -> DataFrame:
    """Encode `labels` and `rows` as delimited strings. In a shuffle, an array's per-element overhead exceeds the cell text."""
    rows_expr = f"array_join(transform(rows, line -> array_join(line, {_BETWEEN_CELLS})), {_BETWEEN_ROWS})"
    return tables.selectExpr(
        "* EXCEPT (labels, rows)",
        once(labels=f"array_join(labels, {_BETWEEN_CELLS})", rows=rows_expr),
    )


def _deserialize_cells(tables: DataFrame) -> DataFrame:
    rows_expr = f"transform(split(rows, {_BETWEEN_ROWS}), line -> split(line, {_BETWEEN_CELLS}))"
    return tables.selectExpr(
        "* EXCEPT (labels, rows)",
        once(labels=f"split(labels, {_BETWEEN_CELLS})", rows=rows_expr),
    )
