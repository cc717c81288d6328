"""Completeness metrics for page text, and analysis of the cross-references between pages."""

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from gridharvest.functions.expressions import aliased_columns, once
from gridharvest.functions.pages import PAGE_REFERENCE_LIMIT, page_references
from gridharvest.functions.text import is_blank
from gridharvest.operators.scaling import attach
from gridharvest.sources.tables import PAGE_KEY
from gridharvest.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

_REACHABLE_PAGES_SCHEMA = pa.schema(
    {
        "doc": pa.string(),
        "page_no": pa.int64(),
        "hops": pa.int32(),
        "start_page": pa.int64(),
    }
)


def deduplicate_pages(page_text: DataFrame) -> DataFrame:
    """Return one row per page, with its `text`."""
    return page_text.select(*PAGE_KEY, "text").dropDuplicates(PAGE_KEY)


def count_references(page_text: DataFrame) -> DataFrame:
    """Count how often each page references each page number. Only the numbers are shuffled, not the text."""
    return (
        page_text.selectExpr(*PAGE_KEY, once(refs=page_references("text")))
        .filter("size(refs) > 0")
        .dropDuplicates(PAGE_KEY)
        .selectExpr(*PAGE_KEY, "explode(refs) AS ref_page")
        .groupBy(*PAGE_KEY, "ref_page")
        .agg(*aliased_columns(mentions="int(count(*))"))
    )


def compute_page_counts(report_files: DataFrame, page_text: DataFrame) -> DataFrame:
    """Return each document's last page, its counts of ingested, missing and blank pages, and its first missing page.

    The first gap is either page 1 or directly follows an ingested page. Each page therefore emits its successor
    as a candidate, so the gap is found by aggregation alone, without sorting a document's pages.
    """
    candidate_pages = (
        page_text.filter("page_no >= 1")
        .selectExpr(
            "doc",
            f"stack(2, page_no, {is_blank('text')}, try_add(page_no, 1), NULL) AS (page_no, blank)",
        )
        .groupBy(*PAGE_KEY)
        .agg(*aliased_columns(blank="max(blank)"))
    )
    page_counts = candidate_pages.groupBy("doc").agg(
        *aliased_columns(
            last_page="max(page_no) FILTER (WHERE blank IS NOT NULL)",
            landed_pages="count(blank)",
            blank_pages="count_if(blank)",
            first_gap="IF(min(page_no) > 1, 1, min(page_no) FILTER (WHERE blank IS NULL))",
        )
    )
    return (
        report_files.select("doc")
        .join(page_counts, "doc", "left")
        .fillna(0, ["last_page", "landed_pages", "blank_pages"])
        .selectExpr(
            "doc",
            "last_page",
            "landed_pages",
            "last_page - landed_pages AS missing_pages",
            "blank_pages",
            "IF(first_gap < last_page, first_gap, NULL) AS first_missing_page",
        )
    )


def find_reachable_pages(page_text: DataFrame, start_pages: DataFrame) -> DataFrame:
    """Return the pages reachable by references from `start_pages`, with the fewest `hops` and the lowest such `start_page`.

    A page reference has at most four digits, so every path stays within a document's first `PAGE_REFERENCE_LIMIT`
    pages, regardless of its length. Start pages beyond that limit are reduced to one seed per page they reference.
    Each bounded bucket of pages is then searched in memory, to any depth, which avoids a shuffle per hop.
    """
    page_refs = page_text.selectExpr(
        *PAGE_KEY, f"array_distinct({page_references('text')}) AS refs"
    )
    pages = attach(
        page_refs,
        start_pages.selectExpr(*PAGE_KEY, "true AS is_start").distinct(),
        PAGE_KEY,
        "left",
    )
    within_limit = f"page_no BETWEEN 0 AND {PAGE_REFERENCE_LIMIT - 1}"
    page_node_expr = f"""named_struct(
        'page_no', page_no, 'refs', IF({within_limit}, refs, array()), 'seed', IF(is_start, array(0, page_no), NULL))"""
    seed_nodes_expr = f"""transform(IF({within_limit}, array(), refs), ref -> named_struct(
        'page_no', bigint(ref), 'refs', CAST(NULL AS array<int>), 'seed', array(1, page_no)))"""
    page_buckets = (
        pages.filter(f"is_start OR {within_limit}")
        .selectExpr(
            "doc", f"inline(concat(array({page_node_expr}), {seed_nodes_expr}))"
        )
        .groupBy(*PAGE_KEY)
        .agg(*aliased_columns(refs="max(refs)", seed="min(seed)"))
        .filter("refs IS NOT NULL")
        .groupBy("doc", *aliased_columns(stretch=f"page_no div {PAGE_REFERENCE_LIMIT}"))
        .agg(
            *aliased_columns(
                pages="collect_list(struct(page_no, refs, seed))", n_seeds="count(seed)"
            )
        )
        .filter("n_seeds > 0")
    )
    return page_buckets.mapInArrow(
        _search_page_batches, "doc string, page_no bigint, hops int, start_page bigint"
    )


def _search_page_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        reachable_pages = [
            {
                "doc": doc.as_py(),
                "page_no": page_no,
                "hops": hops,
                "start_page": start_page,
            }
            for doc, pages in zip(batch["doc"], batch["pages"])
            for hops, start_page, page_no in _find_nearest_starts(pages.as_py())
        ]
        yield pa.RecordBatch.from_pylist(reachable_pages, _REACHABLE_PAGES_SCHEMA)


def _find_nearest_starts(pages: list[dict]) -> Iterator[tuple[int, int, int]]:
    unvisited = {page["page_no"]: page["refs"] for page in pages}
    queue = sorted((*page["seed"], page["page_no"]) for page in pages if page["seed"])
    while queue:
        hops, start_page, page_no = heapq.heappop(queue)
        if page_no in unvisited:
            yield hops, start_page, page_no
            for ref in unvisited.pop(page_no):
                if ref in unvisited:
                    heapq.heappush(queue, (hops + 1, start_page, ref))
