"""Match tables across an issuer's consecutive reports by their row labels.

This is an exact set-similarity join with prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). With labels
globally ordered from rarest to most frequent, two sufficiently similar sets must share a label in their
prefixes. Only prefixes are joined, so a label like "Total" doesn't pair every table with every other.
Label sets stay exploded as one row per label, keyed by a numeric grid ID, so no task needs a whole set.
Labels that recur in consecutive years also get a numeric ID; all others only count towards their set's size.
"""

from pyspark.sql import DataFrame

from gridharvest.functions.expressions import aliased_columns, over
from gridharvest.functions.pages import page_number
from gridharvest.operators.grids import (
    get_grid_layouts,
    materialize_bands_with_grid_id,
    filter_grids_with_body,
)
from gridharvest.operators.manifest import filter_listed_pages
from gridharvest.operators.scaling import attach
from gridharvest.operators.table_checks import get_reports_with_year
from gridharvest.operators.unpivot import indicator_names_expr
from gridharvest.sources.tables import GRID_KEY, PAGE_KEY
from gridharvest.workspace import stored

MIN_SIMILARITY = 0.6
# Labels are ranked by frequency bucket, then by one of this many hash buckets, so even a large grid has few ranks.
TIE_BREAK_BUCKETS = 64

_LABEL_KEY = ["issuer_id", "label"]
_LABEL_YEAR_PAIR_KEY = ["label_no", "first_year"]


def find_matching_tables(
    grids: DataFrame, report_files: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Pair an issuer's grids from consecutive years whose row labels have a Jaccard similarity >= `min_similarity`."""
    bands = _materialize_band_labels(grids)
    grid_keys = get_grid_layouts(bands).select("grid", *GRID_KEY)
    next_key_cols = [f"next_{column}" for column in GRID_KEY]
    pairs = _similar_grids(
        _get_distinct_row_labels(bands, report_files), min_similarity
    )
    pairs_with_keys = pairs.join(grid_keys, "grid").join(
        grid_keys.toDF("next_grid", *next_key_cols), "next_grid"
    )
    return pairs_with_keys.select(*GRID_KEY, *next_key_cols, "similarity")


def carry_forward_pages(
    grids: DataFrame,
    report_files: DataFrame,
    manifest: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return pages in the next year's reports that match a topic's listed tables but aren't listed for that topic yet.

    `earlier_doc` and `earlier_page` locate the most similar listed table. A site register can repeat one table for
    thousands of sites, so grids with identical labels are matched through one representative (`model`), not pairwise.
    """
    bands = (
        _materialize_band_labels(grids)
        .selectExpr("*", f"{page_number('source_page')} AS page_no")
        .dropna(subset="page_no")
    )
    labels = _get_distinct_row_labels(bands, report_files)
    grid_pages = stored(
        _with_representative_grid(labels).join(
            get_grid_layouts(bands).select("grid", *PAGE_KEY), "grid"
        )
    )
    representative_labels = stored(
        labels.join(grid_pages.filter("grid = model"), "grid", "left_semi")
    )
    listed_pages = stored(
        filter_listed_pages(
            grid_pages.select(*PAGE_KEY), manifest.filter("table_name != ''")
        ).distinct()
    )
    first_listings = (
        grid_pages.join(listed_pages, PAGE_KEY)
        .groupBy(*aliased_columns(grid="model"), "table_name")
        .agg(*aliased_columns(earlier="min(struct(doc, page_no))"))
    )
    best_matches = (
        attach(
            _similar_grids(representative_labels, min_similarity),
            first_listings,
            "grid",
        )
        .groupBy(*aliased_columns(model="next_grid"), "table_name")
        .agg(*aliased_columns(best="min(struct(-similarity AS distance, earlier))"))
    )
    return (
        attach(grid_pages, best_matches, "model")
        .groupBy(*PAGE_KEY, "table_name")
        .agg(*aliased_columns(best="min(best)"))
        .selectExpr(
            *PAGE_KEY,
            "table_name",
            "-best.distance AS similarity",
            "best.earlier.doc AS earlier_doc",
            "best.earlier.page_no AS earlier_page",
        )
        .join(listed_pages, [*PAGE_KEY, "table_name"], "left_anti")
    )


def _materialize_band_labels(grids: DataFrame) -> DataFrame:
    labels_expr = f"array_distinct(transform({indicator_names_expr()}, kpi -> lower(kpi))) AS row_labels"
    return materialize_bands_with_grid_id(
        filter_grids_with_body(grids), "source_page", labels_expr
    )


def _get_distinct_row_labels(bands: DataFrame, report_files: DataFrame) -> DataFrame:
    """Return the distinct labels of each grid with a report year. Only multi-band grids need deduplication."""
    bands_with_year = bands.join(get_reports_with_year(report_files), "doc")
    columns = ["grid", "issuer_id", "report_year", "explode(row_labels) AS label"]
    multi_band_labels = (
        bands_with_year.filter("NOT is_whole").selectExpr(*columns).distinct()
    )
    return stored(
        bands_with_year.filter("is_whole").selectExpr(*columns).union(multi_band_labels)
    )


def _with_representative_grid(labels: DataFrame) -> DataFrame:
    """Map each `grid` to a representative (`model`) with the same issuer, year and 128-bit label set hash."""
    group_key = ["issuer_id", "report_year", "label_set"]
    fingerprint_expr = "struct(bit_xor(xxhash64(1, label)) AS high, bit_xor(xxhash64(2, label)) AS low)"
    fingerprints = labels.groupBy("grid", "issuer_id", "report_year").agg(
        *aliased_columns(label_set=fingerprint_expr)
    )
    representatives = fingerprints.groupBy(*group_key).agg(
        *aliased_columns(model="min(grid)")
    )
    return attach(fingerprints, representatives, group_key).select("grid", "model")


def _similar_grids(labels: DataFrame, min_similarity: float) -> DataFrame:
    recurring_labels = stored(_rank_recurring_labels(labels))
    prefixes = stored(
        _select_prefix_labels(
            recurring_labels,
            labels.groupBy("grid").agg(*aliased_columns(size="count(*)")),
            min_similarity,
        )
    )
    next_year_prefixes = prefixes.filter("is_next").selectExpr(
        *_LABEL_YEAR_PAIR_KEY, "grid AS next_grid", "size AS next_size"
    )
    candidates = (
        prefixes.filter("NOT is_next")
        .join(next_year_prefixes, _LABEL_YEAR_PAIR_KEY)
        .filter(
            f"least(size, next_size) >= {min_similarity} * greatest(size, next_size)"
        )
        .selectExpr("grid", "next_grid", "size + next_size AS sizes")
        .distinct()
    )
    return (
        candidates.join(
            recurring_labels.filter("NOT is_next").select("grid", "label_no"), "grid"
        )
        .join(
            recurring_labels.filter("is_next").selectExpr(
                "grid AS next_grid", "label_no"
            ),
            ["next_grid", "label_no"],
        )
        .groupBy("grid", "next_grid", "sizes")
        .agg(*aliased_columns(similarity="count(*) / (sizes - count(*))"))
        .filter(f"similarity >= {min_similarity}")
    )


def _rank_recurring_labels(labels: DataFrame) -> DataFrame:
    """Assign an ID and `rank` to each label that a grid may share with the next year or, if `is_next`, the previous year.

    A label's years are stored as a bitmask. Years 64 apart share a bit, which only causes harmless false positives.
    """
    rank_expr = f"int(8 * log2(n_grids)) * {TIE_BREAK_BUCKETS} + pmod(hash(label), {TIE_BREAK_BUCKETS})"
    label_ids = stored(
        labels.groupBy(*_LABEL_KEY)
        .agg(
            *aliased_columns(
                n_grids="count(*)", years="bit_or(shiftleft(1L, report_year))"
            )
        )
        .filter("(years & (shiftleft(years, 1) | shiftrightunsigned(years, 63))) != 0")
        .selectExpr(
            *_LABEL_KEY,
            "years",
            f"{rank_expr} AS rank",
            "monotonically_increasing_id() AS label_no",
        )
    )
    return (
        labels.join(label_ids, _LABEL_KEY)
        .selectExpr(
            "*",
            "stack(2, false, report_year, true, report_year - 1) AS (is_next, first_year)",
        )
        .filter("(years & shiftleft(1L, report_year + IF(is_next, -1, 1))) != 0")
        .select(*_LABEL_YEAR_PAIR_KEY, "is_next", "grid", "rank")
    )


def _select_prefix_labels(
    ranked_labels: DataFrame, set_sizes: DataFrame, min_similarity: float
) -> DataFrame:
    """Select each grid's prefix labels, once as the earlier and once as the later side of a year pair."""
    # A match shares at least this many labels, so dropping fewer of the most frequent ones leaves a shared label.
    min_overlap = f"ceil({min_similarity} * size)"
    prefix_ranks = (
        ranked_labels.groupBy("grid", "is_next", "rank")
        .count()
        .join(set_sizes, "grid")
        .selectExpr(
            "*", f"sum(count) {over('grid', 'is_next', order='rank DESC')} AS as_common"
        )
        .filter(f"as_common >= {min_overlap}")
    )
    return ranked_labels.join(prefix_ranks, ["grid", "is_next", "rank"]).select(
        *_LABEL_YEAR_PAIR_KEY, "is_next", "grid", "size"
    )
