"""Data quality checks and summary statistics for an extracted dataset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit, xxhash64

from gridharvest.functions.expressions import aliased_columns, once, over
from gridharvest.functions.pages import page_blocks, page_number
from gridharvest.operators.cascade import TABLE_POSITION_COLUMNS
from gridharvest.operators.dataset import ROW_POSITION_COLUMNS
from gridharvest.operators.facts import INDICATOR_KEY
from gridharvest.operators.grids import get_grid_layouts, filter_grids_with_body
from gridharvest.operators.manifest import filter_listed_pages
from gridharvest.operators.page_ranges import compute_page_coverage
from gridharvest.operators.scaling import BROADCAST_ROWS, attach, prefilter_by_key_hash
from gridharvest.operators.topics import Topics
from gridharvest.sources.tables import PAGE_KEY
from gridharvest.workspace import stored

SAMPLE_SIZE = 10
SAMPLE_SEED = 42
# A (year, KPI) key with more rows than this is treated as a hot key and counted across multiple tasks.
HOT_KEY_ROW_THRESHOLD = 20_000
# A value is implausible if it is outside the published range by this factor, given at least this many facts.
RANGE_MARGIN = 10
MIN_FACTS_FOR_RANGE = 10


def count_rows_by_year_and_category(dataset: DataFrame) -> DataFrame:
    """Count rows per year and category."""
    return dataset.groupBy("year", "category").agg(*aliased_columns(n_rows="count(*)"))


def compute_document_totals(dataset: DataFrame) -> DataFrame:
    """Count rows, numeric values, tables and distinct KPI names per document.

    Tables and KPIs are counted separately, because two distinct counts in one aggregation expand every row threefold.
    """
    table_counts = dataset.groupBy("doc", *TABLE_POSITION_COLUMNS).agg(
        *aliased_columns(n_rows="count(*)", numeric_rows="count(value_num)")
    )
    distinct_kpis = dataset.select("doc", "kpi").distinct()
    agg_exprs = aliased_columns(
        n_rows="sum(n_rows)",
        numeric_rows="sum(numeric_rows)",
        n_tables=f"count({', '.join(TABLE_POSITION_COLUMNS)})",
        n_kpis="count(kpi)",
    )
    return (
        table_counts.unionByName(distinct_kpis, allowMissingColumns=True)
        .groupBy("doc")
        .agg(*agg_exprs)
    )


def find_duplicate_kpis(
    dataset: DataFrame, hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Return KPI names that occur more than once in a year, with their total and per-scope row counts.

    Most KPIs have few rows, so a single shuffle by year and KPI yields both counts. This is exact for any key, but hot
    keys would overload a single task, so they are pre-aggregated before their shuffle instead.
    """
    kpi_key = ["year", "kpi"]
    scope_key = ["year", "kpi", "scope_boundary"]
    kpis = stored(dataset.select(scope_key)).dropna(subset=kpi_key)
    hot_key_counts = (
        kpis.groupBy(kpi_key)
        .agg(*aliased_columns(pair_rows="count(*)"))
        .filter(f"pair_rows > {hot_key_threshold}")
    )
    hot_keys = broadcast(
        stored(hot_key_counts.orderBy(desc("pair_rows")).limit(BROADCAST_ROWS))
    )
    hot_scope_counts = (
        kpis.join(hot_keys, kpi_key)
        .groupBy(*scope_key, "pair_rows")
        .agg(*aliased_columns(scope_rows="count(*)"))
    )
    other_scope_counts = (
        kpis.join(hot_keys, kpi_key, "left_anti")
        .repartition(*kpi_key)
        .groupBy(scope_key)
        .count()
        .selectExpr(
            *scope_key,
            f"sum(count) {over(*kpi_key)} AS pair_rows",
            "count AS scope_rows",
        )
    )
    return hot_scope_counts.union(other_scope_counts).filter("pair_rows > 1")


def sample_rows(
    dataset: DataFrame, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return a deterministic uniform random sample that is independent of row order and partitioning."""
    return dataset.orderBy(
        xxhash64(lit(seed), *ROW_POSITION_COLUMNS), *ROW_POSITION_COLUMNS
    ).limit(size)


def sample_stored_rows(
    dataset: DataFrame, outline: DataFrame | None = None
) -> DataFrame:
    """Apply `sample_rows` to a materialized dataset, scanning only its key columns to choose the sample.

    The dataset is stored in document order, so the other columns are read only from row groups with a sampled row. If
    only an `outline` with the key columns is materialized, the rest are computed just for the sampled manifest rows.
    """
    row_keys = (dataset if outline is None else outline).select(*ROW_POSITION_COLUMNS)
    sampled_positions = [row.manifest_pos for row in sample_rows(row_keys).collect()]
    return sample_rows(dataset.filter(col("manifest_pos").isin(sampled_positions)))


def summarize_processed_pages(blocks: DataFrame) -> DataFrame:
    """Count the documents and blocks that reference each page number in a work list."""
    return compute_page_coverage(blocks, "page_block").withColumnRenamed(
        "n_lists", "n_blocks"
    )


def find_conflicting_values(dataset: DataFrame) -> DataFrame:
    """Return indicators for which a document reports different values under the same name, unit and scope.

    Values are shuffled once, by KPI name. This keeps a table row's values together, so their long key compresses well.
    """
    partition_key = ["doc", "year", "table_name", "kpi"]
    group_key = [*partition_key, "unit", "scope_boundary"]
    # Adding zero normalizes -0.0 to 0.0.
    normalized = dataset.selectExpr(
        "* EXCEPT (value_num)", once(value_num="value_num + 0")
    )
    return (
        normalized.filter("value_num IS NOT NULL")
        .select(*group_key, "value_num", "source_page")
        .repartition(*partition_key)
        .selectExpr(
            "*",
            f"min(value_num) {over(*group_key)} < max(value_num) {over(*group_key)} AS in_conflict",
        )
        .filter("in_conflict")
        .groupBy(group_key)
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                n_values="count(DISTINCT value_num)",
                min_value="min(value_num)",
                max_value="max(value_num)",
                source_pages="sort_array(collect_set(source_page))",
            )
        )
    )


def find_implausible_values(dataset: DataFrame, facts: DataFrame) -> DataFrame:
    """Return values whose magnitude is far outside the range of current facts with the same topic, KPI and unit.

    Zeros carry no information about scale and are ignored in both inputs.
    """
    ranges = (
        facts.filter("value_num != 0")
        .groupBy(*INDICATOR_KEY)
        .agg(
            *aliased_columns(
                n_facts="count(*)",
                smallest="min(abs(value_num))",
                largest="max(abs(value_num))",
            )
        )
        .filter(f"n_facts >= {MIN_FACTS_FOR_RANGE}")
    )
    values = dataset.selectExpr(
        *ROW_POSITION_COLUMNS,
        "doc",
        "source_page",
        "table_name",
        "kpi",
        once(unit="unit", value_num="value_num"),
    )
    return (
        attach(values.filter("value_num != 0"), ranges, INDICATOR_KEY)
        .filter(
            f"abs(value_num) NOT BETWEEN smallest / {RANGE_MARGIN} AND largest * {RANGE_MARGIN}"
        )
        .selectExpr(*values.columns, "smallest", "largest", "n_facts")
    )


def compute_extraction_coverage(
    dataset: DataFrame, manifest: DataFrame, report_files: DataFrame, topics: Topics
) -> DataFrame:
    """Return row counts per report and topic, with a status that identifies the first stage to yield nothing, if any."""
    join_keys = ["doc", "table_name"]
    manifest_counts = (
        manifest.withColumnRenamed("pdf_path", "doc")
        .groupBy(*join_keys)
        .agg(
            *aliased_columns(
                manifest_rows="count(*)", n_blocks=f"sum(size({page_blocks('pages')}))"
            )
        )
    )
    extracted_counts = dataset.groupBy(*join_keys).agg(
        *aliased_columns(kpi_rows="count(*)", numeric_rows="count(value_num)")
    )
    status_expr = """CASE
        WHEN manifest_rows = 0 THEN 'NOT_LISTED'
        WHEN n_blocks = 0 THEN 'PAGES_UNKNOWN'
        WHEN kpi_rows = 0 THEN 'NO_ROWS'
        ELSE 'EXTRACTED' END"""
    return (
        topics.for_each(
            report_files.filter("kind = 'report'").select("doc", "issuer_id")
        )
        .join(manifest_counts, join_keys, "left")
        .join(extracted_counts, join_keys, "left")
        .fillna(0)
        .selectExpr(
            *join_keys,
            "issuer_id",
            "manifest_rows",
            "kpi_rows",
            "numeric_rows",
            f"{status_expr} AS status",
        )
    )


def find_unlisted_tables(
    grids: DataFrame, manifest: DataFrame, page_text: DataFrame, topics: Topics
) -> DataFrame:
    """Return pages with usable tables that are missing from the manifest, along with the topics they match by keyword."""
    table_pages = stored(
        filter_grids_with_body(get_grid_layouts(grids))
        .selectExpr("doc", f"{page_number('source_page')} AS page_no")
        .filter("page_no IS NOT NULL")
        .groupBy(*PAGE_KEY)
        .agg(*aliased_columns(n_grids="count(*)"))
    )
    unlisted_pages = stored(
        table_pages.join(
            filter_listed_pages(table_pages, manifest), PAGE_KEY, "left_anti"
        )
    )
    hits = topics.keyword_hits(
        prefilter_by_key_hash(
            page_text.select(*PAGE_KEY, "text"), unlisted_pages, PAGE_KEY
        )
    )
    page_topics = hits.groupBy(*PAGE_KEY).agg(
        *aliased_columns(topics="sort_array(collect_set(table_name))")
    )
    return unlisted_pages.join(page_topics, PAGE_KEY, "left").selectExpr(
        *PAGE_KEY, "n_grids", "coalesce(topics, array()) AS topics"
    )
