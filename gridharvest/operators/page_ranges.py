"""Join, count and compare page lists as ranges, using only their endpoints.

A typo such as "1-20232024" is a valid range, so ranges are only exploded when the result needs one row per page.
"""

from pyspark.sql import DataFrame

from gridharvest.functions.expressions import aliased_columns, over
from gridharvest.functions.pages import disjoint_page_ranges
from gridharvest.operators.scaling import with_global_row_number
from gridharvest.workspace import measured, stored

# Long sequences are exploded in chunks of this size, which are distributed across tasks.
_EXPLODE_CHUNK_SIZE = 4096
# Range joins use bins of `_STRIDE` pages. A range that spans more than `_FEW_STRIDES` bins counts as long.
_STRIDE, _FEW_STRIDES = 256, 16
# The sweep line restarts for each bucket of this many page numbers, which bounds the window partition size.
_PAGE_BUCKET_SIZE = 1 << 16


def explode_page_ranges(df: DataFrame, pages_col: str = "pages") -> DataFrame:
    """Explode each row's page list into disjoint ranges, one row per range with its `first_page` and `last_page`."""
    ranges = df.selectExpr("*", f"explode({disjoint_page_ranges(pages_col)}) AS run")
    return ranges.selectExpr(
        "* EXCEPT (run)", "run[0] AS first_page", "run[1] AS last_page"
    )


def explode_pages(df: DataFrame, pages_col: str = "pages") -> DataFrame:
    """Explode each row's page list into one row per distinct `page_no`."""
    return _explode_sequence(
        explode_page_ranges(df, pages_col), "first_page", "last_page", "page_no"
    ).drop("first_page", "last_page")


def join_on_page_ranges(
    pages: DataFrame, page_lists: DataFrame, pages_col: str = "pages"
) -> DataFrame:
    """Range-join rows with `doc` and `page_no` to the rows of `page_lists` whose `pages_col` includes that page.

    The ranges are materialized first, so that Spark knows their size and drops unmatched pages right after the scan,
    using a broadcast join or else a Bloom filter, which requires a predicate on the ranges side. A long range is only
    exploded to the bins in which its document has pages, so its cost is bounded by the pages it matches.
    """
    bins_expr = f"explode_outer(IF(high - low < {_FEW_STRIDES}, sequence(low, high), NULL)) AS stride"
    bin_bound_exprs = (
        f"first_page div {_STRIDE} AS low",
        f"last_page div {_STRIDE} AS high",
    )
    ranges = (
        explode_page_ranges(page_lists, pages_col)
        .selectExpr("*", *bin_bound_exprs)
        .selectExpr("*", bins_expr)
    )
    ranges, metrics = measured(ranges, n_long="count_if(stride IS NULL)")
    ranges = stored(ranges)
    pages = pages.selectExpr("*", f"page_no div {_STRIDE} AS stride")
    if metrics.get["n_long"]:
        ranges = stored(
            ranges.unionByName(
                _explode_to_occupied_bins(
                    ranges.filter("stride IS NULL").drop("stride"), pages
                )
            )
        )
    joined = pages.join(
        ranges.filter("stride >= 0").drop("low", "high"), ["doc", "stride"]
    )
    return joined.filter("page_no BETWEEN first_page AND last_page").drop(
        "stride", "first_page", "last_page"
    )


def compute_page_coverage(
    page_lists: DataFrame, pages_col: str = "pages", stretch: int = _PAGE_BUCKET_SIZE
) -> DataFrame:
    """Return each listed `page_no` with the number of documents (`n_docs`) and page lists (`n_lists`) that include it.

    Uses a sweep line over buckets of `stretch` pages: each range emits +1 at its first page and -1 after its last.
    A running sum per document finds where its coverage starts and stops, and a running sum over all documents gives
    both counts between consecutive endpoints. Only then are the page numbers exploded, each of them once.
    """
    bucket_start = f"stretch * {stretch}"
    start_offset = f"greatest(first_page - {bucket_start}, 0)"
    end_offset = f"least(last_page - {bucket_start}, {stretch - 1}) + 1"
    doc_coverage = (
        explode_page_ranges(page_lists.select("doc", pages_col), pages_col)
        .selectExpr(
            "*",
            f"explode(sequence(first_page div {stretch}, last_page div {stretch})) AS stretch",
        )
        .selectExpr(
            "doc",
            "stretch",
            f"stack(2, {start_offset}, 1, {end_offset}, -1) AS (place, change)",
        )
        .groupBy("doc", "stretch", "place")
        .agg(*aliased_columns(change="sum(change)"))
        .selectExpr(
            "*", f"sum(change) {over('doc', 'stretch', order='place')} AS depth"
        )
    )
    running_window = over("stretch", order="place")
    return (
        doc_coverage.groupBy("stretch", "place")
        .agg(
            *aliased_columns(
                docs="sum(int(depth > 0) - int(depth > change))", lists="sum(change)"
            )
        )
        .repartition(page_lists.sparkSession.sparkContext.defaultParallelism, "stretch")
        .selectExpr(
            f"{bucket_start} AS start",
            "place",
            f"lead(place) {running_window} AS next_place",
            f"sum(docs) {running_window} AS n_docs",
            f"sum(lists) {running_window} AS n_lists",
        )
        .filter("n_lists > 0")
        .selectExpr("*", "explode(sequence(place, next_place - 1)) AS offset")
        .selectExpr("start + offset AS page_no", "n_docs", "n_lists")
    )


def find_overlapping_ranges(
    page_lists: DataFrame, pages_col: str = "pages"
) -> DataFrame:
    """Return each overlap (`first_page`, `last_page`) of two ranges in a `doc`, with their rows as `one` and `other`.

    The remaining columns of `page_lists` must uniquely identify its rows. All range endpoints are numbered in page
    order, and each range is paired with those that start between its own two endpoints. The cost is therefore one sort
    plus the actual overlaps, regardless of how long the ranges are or how many a document has.
    """
    row_struct = (
        f"struct({', '.join(page_lists.drop('doc', pages_col).columns)}) AS one"
    )
    range_keys = ["doc", "one", "first_page", "last_page"]
    endpoints = explode_page_ranges(
        page_lists.selectExpr("doc", row_struct, pages_col), pages_col
    ).selectExpr(
        *range_keys,
        "stack(2, first_page, false, last_page, true) AS (page_no, is_last)",
    )
    ranked_endpoints = with_global_row_number(
        endpoints, ["doc", "page_no", "is_last", "one"], "place"
    )
    rank_intervals = (
        ranked_endpoints.groupBy(*range_keys)
        .agg(*aliased_columns(low="min(place) + 1", high="max(place) - 1"))
        .filter("low <= high")
    )
    range_starts = ranked_endpoints.filter("NOT is_last").selectExpr(
        "place", "one AS other", "page_no", "last_page AS other_last"
    )
    return (
        _explode_sequence(rank_intervals, "low", "high", "place")
        .join(range_starts, "place")
        .selectExpr(
            "doc",
            "one",
            "other",
            "page_no AS first_page",
            "least(last_page, other_last) AS last_page",
        )
    )


def _explode_to_occupied_bins(ranges: DataFrame, pages: DataFrame) -> DataFrame:
    """Explode each range into one row per bin (`stride`) from `low` to `high` in which its document has a page.

    The join key is a coarser bin (`zone`), sized so that each range spans at most two of them.
    """
    scaled_ranges = ranges.selectExpr(
        "*", "int(8 * ceil(length(bin(high - low)) / 8)) AS scale"
    )
    coarse_bins_expr = (
        "explode(sequence(shiftright(low, scale), shiftright(high, scale))) AS zone"
    )
    occupied_bins = (
        pages.select("doc", "stride")
        .distinct()
        .selectExpr("*", "explode(sequence(8, 56, 8)) AS scale")
    )
    return (
        scaled_ranges.selectExpr("*", coarse_bins_expr)
        .join(
            occupied_bins.selectExpr("*", "shiftright(stride, scale) AS zone"),
            ["doc", "scale", "zone"],
        )
        .filter("stride BETWEEN low AND high")
        .drop("scale", "zone")
    )


def _explode_sequence(
    df: DataFrame, start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from `start_col` to `end_col`, inclusive.

    Spark estimates the result to be as small as the input, so a merge hint prevents it from being broadcast.
    """
    chunks = df.selectExpr(
        "*", f"explode(sequence({start_col}, {end_col}, {_EXPLODE_CHUNK_SIZE})) AS step"
    )
    explode_chunk_expr = f"explode(sequence(step, step + least({end_col} - step, {_EXPLODE_CHUNK_SIZE - 1}))) AS {output_col}"
    repartitioned = chunks.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return repartitioned.selectExpr("* EXCEPT (step)", explode_chunk_expr).hint("merge")
