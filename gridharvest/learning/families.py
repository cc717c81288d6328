"""Discover recurring table types by clustering grids on their text and shape.

Clustering uses label propagation on the bipartite graph of grids and terms. Each grid starts in the family of its
highest-weighted term. Each iteration then assigns every term to the family that uses it most, and every grid to the
family its terms vote for. All terms are used, and the number of families is determined by the data.

Iterations identify a grid only by a numeric ID. Its terms are stored in one record, and frequent terms are looked up locally.
"""

from pyspark.sql import DataFrame

from gridharvest.functions.expressions import let, aliased_columns, once, over
from gridharvest.functions.numbers import first_calendar_year
from gridharvest.functions.text import distinct_words
from gridharvest.operators.grids import get_grid_layouts, materialize_bands_with_grid_id
from gridharvest.operators.scaling import attach, skew_aware_lookup_join
from gridharvest.operators.topics import Topics
from gridharvest.sources.tables import GRID_KEY
from gridharvest.workspace import stored

NUM_ITERATIONS = 4
NUM_TOP_TERMS = 6
# A family is a table type if most of its grids have body rows, those grids meet MIN_GRIDS and MIN_SOURCES, and at least
# MIN_OWN_WORDS of its top terms are distinctive: found in at least half of its grids, in MIN_SOURCES sources, and more
# often inside the family than outside. This stops one issuer's site names from forming a type, however many years it reports them.
MIN_GRIDS, MIN_SOURCES, MIN_OWN_WORDS = 5, 3, 3
# A table type is new if no topic's keywords occur in at least this fraction of its grids.
COVERAGE_THRESHOLD = 0.25


def cluster_table_families(
    grids: DataFrame, topics: Topics, passes: int = NUM_ITERATIONS
) -> DataFrame:
    """Return each grid with its `family_id` and that family's size, top terms and nearest topic.

    `is_new_kind` flags recurring families that no topic covers. A grid's terms are the words in its labels plus
    a few shape tokens. `grids` must have the `source` column added by `catalogue.with_source_id`.
    """
    bands = _tokenize_bands(grids)
    grid_terms = _collect_grid_terms(bands)
    vocabulary = stored(_vocabulary(grid_terms, get_grid_layouts(bands).count()))
    weighted_terms = skew_aware_lookup_join(
        _explode_terms(grid_terms),
        vocabulary.selectExpr("term", "weight", "all_grids AS demand"),
        "term",
    )
    assignments = stored(
        weighted_terms.groupBy("grid").agg(
            *aliased_columns(family_id="xxhash64(max(struct(weight, term)).term)")
        )
    )
    for _ in range(passes):
        assignments = stored(_reassign_families(assignments, grid_terms, vocabulary))
    summary = _compute_topic_coverage(assignments, bands, topics).join(
        _top_family_terms(assignments, grid_terms, vocabulary), "family_id"
    )
    is_table_type = f"recurs AND size(filter(own_word_grids, grids -> 2 * grids >= family_grids)) >= {MIN_OWN_WORDS}"
    is_new_kind = (
        f"{is_table_type} AND topic_share < {COVERAGE_THRESHOLD} AS is_new_kind"
    )
    grid_families = (
        get_grid_layouts(bands).join(assignments, "grid").select(*GRID_KEY, "family_id")
    )
    return attach(
        grid_families,
        summary.selectExpr("* EXCEPT (recurs, own_word_grids)", is_new_kind),
        "family_id",
    )


def _tokenize_bands(grids: DataFrame) -> DataFrame:
    header = "flatten(slice(top, 1, header_rows))"
    row_labels = "transform(rows, line -> line[name_col])"
    label_text = let("name_col", "kpi_col", f"concat_ws(' | ', {header}, {row_labels})")
    shape = f"""array(
        concat('[', least(size(col_ids), 8), ' columns]'),
        concat('[', IF(n_rows < 16, 'short', 'long'), ']'),
        IF(exists(labels, label -> {first_calendar_year("label")} IS NOT NULL), '[by year]', '[not by year]'))"""
    terms = f"concat({distinct_words('text')}, shape) AS terms"
    return materialize_bands_with_grid_id(
        grids.selectExpr("*", once(text=label_text, shape=shape)),
        "source",
        "body_rows",
        "text",
        terms,
    )


def _collect_grid_terms(bands: DataFrame) -> DataFrame:
    """Return each grid's distinct `terms`. Multi-band grids have an unbounded number, so they get one record per term."""
    id_cols = ["grid", "doc", "source"]
    multi_band_terms = (
        _explode_terms(bands.filter("NOT is_whole"))
        .selectExpr(*id_cols, "array(term) AS terms")
        .distinct()
    )
    return (
        bands.filter("is_whole")
        .select(*id_cols, "terms")
        .union(stored(multi_band_terms))
    )


def _explode_terms(grid_terms: DataFrame) -> DataFrame:
    return grid_terms.selectExpr("* EXCEPT (terms)", "explode(terms) AS term")


def _vocabulary(grid_terms: DataFrame, n_grids: int) -> DataFrame:
    """Weight terms by inverse grid frequency and by document count, which downweights a single issuer's site names."""
    weight = f"power(ln({n_grids + 1} / count(*)) * ln(count(DISTINCT doc) + 0.5D), 2)"
    return (
        _explode_terms(grid_terms)
        .groupBy("term")
        .agg(*aliased_columns(weight=weight, all_grids="count(*)"))
    )


def _reassign_families(
    assignments: DataFrame, grid_terms: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Run one label propagation step, downweighting terms spread over many families. Integer votes keep sums deterministic."""
    term_counts = (
        _explode_terms(grid_terms.join(assignments, "grid"))
        .groupBy("term", "family_id")
        .count()
    )
    term_votes = (
        term_counts.groupBy("term")
        .agg(
            *aliased_columns(
                family_id="max(struct(count, family_id)).family_id",
                share="max(count) / sum(count)",
            )
        )
        .join(vocabulary, "term")
        .selectExpr(
            "term",
            "family_id",
            "bigint(1000 * weight * sqrt(share)) AS vote",
            "all_grids AS demand",
        )
    )
    vote_totals = (
        skew_aware_lookup_join(_explode_terms(grid_terms), term_votes, "term")
        .groupBy("grid", "family_id")
        .agg(*aliased_columns(votes="sum(vote)"))
    )
    return vote_totals.groupBy("grid").agg(
        *aliased_columns(family_id="max(struct(votes, family_id)).family_id")
    )


def _top_family_terms(
    assignments: DataFrame, grid_terms: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    by_term = _explode_terms(grid_terms.join(assignments, "grid")).groupBy(
        "family_id", "term"
    )
    term_counts = by_term.agg(
        *aliased_columns(count="count(*)", n_sources="count(DISTINCT source)")
    ).join(vocabulary, "term")
    is_distinctive = f"2 * count > all_grids AND n_sources >= {MIN_SOURCES} AND NOT startswith(term, '[')"
    distinctive_counts = f"collect_list(IF({is_distinctive}, count, NULL))"
    return (
        term_counts.selectExpr(
            "*",
            f"row_number() {over('family_id', order='count * weight DESC, term')} AS place",
        )
        .filter(f"place <= {NUM_TOP_TERMS}")
        .groupBy("family_id")
        .agg(
            *aliased_columns(
                family_terms="sort_array(collect_list(struct(place, term))).term",
                own_word_grids=distinctive_counts,
            )
        )
    )


def _compute_topic_coverage(
    assignments: DataFrame, bands: DataFrame, topics: Topics
) -> DataFrame:
    topic_hits = (
        topics.keyword_hits(bands.select("grid", "text"))
        .select("grid", "table_name")
        .distinct()
    )
    topic_counts = (
        topic_hits.join(assignments, "grid").groupBy("family_id", "table_name").count()
    )
    nearest_topics = topic_counts.groupBy("family_id").agg(
        *aliased_columns(
            nearest_topic="min_by(table_name, struct(-count, table_name))",
            mentions="max(count)",
        )
    )
    is_recurring = f"""count_if(body_rows > 0) >= greatest({MIN_GRIDS}, count(*) div 2 + 1)
        AND count(DISTINCT IF(body_rows > 0, source, NULL)) >= {MIN_SOURCES}"""
    grids = get_grid_layouts(bands).join(assignments, "grid")
    return (
        grids.groupBy("family_id")
        .agg(*aliased_columns(family_grids="count(*)", recurs=is_recurring))
        .join(nearest_topics, "family_id", "left")
        .selectExpr(
            "* EXCEPT (mentions)", "coalesce(mentions, 0) / family_grids AS topic_share"
        )
    )
