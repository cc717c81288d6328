"""Predict each grid's first body row and label column, using manually reviewed grids as training data.

Both are ranking problems, with every row or every column as a candidate. Each candidate is encoded as small
integer features and scored by a decision tree, and the top-scoring one is selected per grid. The rule-based
heuristics only break ties, so they act as the fallback when there are no reviews.
"""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from gridharvest.functions.expressions import aliased_columns, once, over, quoted
from gridharvest.functions.numbers import CALENDAR_YEAR
from gridharvest.functions.text import full_match
from gridharvest.sources.tables import GRID_KEY, LATTICE
from gridharvest.workspace import checkpointed, run_concurrently

TREE_DEPTH = 6
# Features are capped at LEVELS - 1 and treated as categorical, so the tree needs no sampling to find splits.
LEVELS = 8

# Cell types counted by the features. A cell gets the first type whose pattern it fully matches.
_CELL_TYPE_PATTERNS = {
    "empty": "",
    "year": rf"\p{{L}}{{0,3}} ?{CALENDAR_YEAR}",
    "unit": r"\(.*\)",
    "figure": r"[^\p{L}0-9]*+[0-9].*",
    "words": r".*\p{L}{2}.*",
}


def predict_layouts(grids: DataFrame, reviews: DataFrame) -> DataFrame:
    """Predict each grid's `first_body_row` (a `row_idx`) and `label_col` (a `col_idx`)."""
    when_clauses = " ".join(
        f"WHEN {full_match('text', pattern)} THEN '{name}'"
        for name, pattern in _CELL_TYPE_PATTERNS.items()
    )
    cell_types = f"transform(rows, line -> transform(line, text -> CASE {when_clauses} ELSE 'sign' END))"
    # Skip the grid's first row: it is rarely part of the body, so it carries no signal about a column.
    width = "aggregate(slice(rows, IF(rows_before = 0, 2, 1), size(rows)), 0L, (sum, line) -> sum + length(line[i]))"
    layout_cols = [
        *GRID_KEY,
        "row_ids",
        "rows_before",
        "col_ids",
        "n_rows",
        "header_rows",
        "kpi_col",
        "filled",
        "worded",
    ]
    typed_bands = checkpointed(
        grids.selectExpr(*layout_cols, once(rows="rows")).selectExpr(
            *layout_cols,
            f"{cell_types} AS kinds",
            f"transform(col_ids, (id, i) -> {width}) AS widths",
        )
    )
    body_starts, label_columns = run_concurrently(
        grids.sparkSession,
        lambda: _select_best_candidates(
            _build_row_candidates(typed_bands), reviews, "first_body_row"
        ),
        lambda: _select_best_candidates(
            _build_column_candidates(typed_bands), reviews, "label_col"
        ),
    )
    return body_starts.join(label_columns, GRID_KEY)


def _count_cell_types(array_expr: str, *cell_types: str) -> str:
    return f"size(filter({array_expr}, kind -> kind IN ({quoted(*cell_types)})))"


def _build_row_candidates(bands: DataFrame) -> DataFrame:
    """Build a candidate for each row and one past the last, with features from the row, its neighbours and the rows above."""
    type_counts = [
        f"least({_count_cell_types('line', cell_type)}, 2)"
        for cell_type in ("year", "unit", "figure", "words")
    ]
    row_features = [
        *type_counts,
        "least(size(array_remove(line, 'empty')), 2)",
        "int(line[0] = 'empty')",
    ]
    padding_row = f"array_repeat({LEVELS - 1}, {len(row_features)})"

    def first_matching_indices(condition: str) -> str:
        """Build SQL for the indices of a band's first `LEVELS` matching rows. Features are capped, so more aren't needed."""
        return f"slice(array_compact(transform(kinds, (line, i) -> IF({condition}, i, NULL))), 1, {LEVELS})"

    band_features = bands.selectExpr(
        "* EXCEPT (kinds)",
        once(
            profiles=f"transform(kinds, line -> array({', '.join(row_features)}))",
            figured=first_matching_indices("array_contains(line, 'figure')"),
            broad=first_matching_indices("size(array_remove(line, 'empty')) > 1"),
        ),
    )
    band_key = [*GRID_KEY, "rows_before"]
    band_window = over(*GRID_KEY, order="rows_before")
    band_context = band_features.selectExpr(
        *band_key,
        f"coalesce(lag(element_at(profiles, -1)) {band_window}, {padding_row}) AS above",
        f"coalesce(lead(profiles[0]) {band_window}, {padding_row}) AS below",
        *(
            f"int(sum(size({column})) {band_window}) - size({column}) AS {column}_before"
            for column in ("figured", "broad")
        ),
    )
    preceding_counts = ", ".join(
        f"{column}_before + size(filter({column}, i -> i < place))"
        for column in ("figured", "broad")
    )
    position_features = f"array(rows_before + place, int(engine = {quoted(LATTICE)}), {preceding_counts})"
    fallback_by_offset = {-1: "above", 0: "below", 1: "below"}
    context_features = ", ".join(
        f"coalesce(get(profiles, place + {offset}), {fallback})"
        for offset, fallback in fallback_by_offset.items()
    )
    return (
        band_features.join(band_context, band_key)
        .selectExpr(
            "*",
            "explode(sequence(0, size(row_ids) - int(rows_before + size(row_ids) < n_rows))) AS place",
        )
        .selectExpr(
            *GRID_KEY,
            "greatest(coalesce(get(row_ids, place), try_add(element_at(row_ids, -1), 1)), 0) AS candidate",
            "rows_before + place = header_rows AS by_rule",
            f"concat({position_features}, {context_features}) AS traits",
        )
    )


def _build_column_candidates(bands: DataFrame) -> DataFrame:
    """Build a candidate for each column, with features from its cell statistics and how they compare with other columns."""
    text_cell_count = "size(filter(slice(kinds, IF(rows_before = 0, 2, 1), size(kinds)), line -> line[i] = 'words'))"
    zipped_stats = "arrays_zip(col_ids, filled, worded, widths, words)"
    column_stats = (
        bands.selectExpr(
            "*", f"transform(col_ids, (id, i) -> {text_cell_count}) AS words"
        )
        .selectExpr(
            *GRID_KEY,
            "n_rows",
            "kpi_col",
            f"posexplode({zipped_stats}) AS (place, tally)",
        )
        .groupBy(
            *GRID_KEY,
            "n_rows",
            "kpi_col",
            "place",
            "tally.col_ids",
            "tally.filled",
            "tally.worded",
        )
        .agg(*aliased_columns(width="sum(tally.widths)", words="sum(tally.words)"))
    )
    preceding_window = over(
        *GRID_KEY, order="place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    features = f"""array(
        place,
        int(place = kpi_col),
        int(width = max(width) {over(*GRID_KEY)}),
        int(words = max(words) {over(*GRID_KEY)}),
        int(count(IF(2 * words >= n_rows - 1, 1, NULL)) {preceding_window}),
        int(4 * words / n_rows),
        int(4L * worded / filled),
        int(4L * filled / n_rows))"""
    return column_stats.selectExpr(
        *GRID_KEY,
        "col_ids AS candidate",
        "place = kpi_col AS by_rule",
        f"{features} AS traits",
    )


def _with_features(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("features", array_to_vector(col("traits")))


def _select_best_candidates(
    candidates: DataFrame, reviews: DataFrame, target: str
) -> DataFrame:
    candidates = candidates.withColumn(
        "traits", expr(f"transform(traits, trait -> least(trait, {LEVELS - 1}))")
    )
    examples = checkpointed(
        candidates.join(reviews.filter(f"{target} IS NOT NULL"), GRID_KEY)
        .groupBy("traits", *aliased_columns(label=f"double(candidate = {target})"))
        .agg(*aliased_columns(weight="double(count(*))"))
    )
    score = lit(0)
    if example := examples.first():
        nominal_attrs = [
            {"idx": index, "num_vals": LEVELS} for index in range(len(example.traits))
        ]
        # The tree requires at least as many rows as a feature has levels. Replicating every row preserves the proportions.
        training_df = (
            _with_features(examples.selectExpr("*", f"explode(sequence(1, {LEVELS}))"))
            .withMetadata(
                "features",
                {
                    "ml_attr": {
                        "attrs": {"nominal": nominal_attrs},
                        "num_attrs": len(nominal_attrs),
                    }
                },
            )
            .withMetadata("label", {"ml_attr": {"type": "nominal", "num_vals": 2}})
        )
        tree = DecisionTreeClassifier(
            weightCol="weight",
            maxDepth=TREE_DEPTH,
            minWeightFractionPerNode=0.0005,
            seed=0,
        )
        candidates = tree.fit(training_df).transform(_with_features(candidates))
        score = vector_to_array(col("probability"))[1]
    best_candidate = "max_by(candidate, struct(score, by_rule, -bigint(candidate)))"
    return (
        candidates.withColumn("score", score)
        .groupBy(*GRID_KEY)
        .agg(*aliased_columns(**{target: best_candidate}))
    )
