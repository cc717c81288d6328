"""Predict page topics and indicator categories from manually labelled examples."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gridharvest.functions.expressions import aliased_columns, over
from gridharvest.functions.text import clean_text, distinct_words
from gridharvest.operators.facts import get_valid_rows
from gridharvest.operators.pages import deduplicate_pages
from gridharvest.operators.scaling import (
    attach,
    skew_aware_lookup_join,
    prefilter_by_key_hash,
)
from gridharvest.operators.topics import join_listed_topics
from gridharvest.sources.tables import PAGE_KEY
from gridharvest.workspace import checkpointed, stored

# Jelinek-Mercer smoothing: P(token | label) gives this weight to the token's overall frequency and the rest to its per-label frequency.
SMOOTHING = 0.1
# Log probabilities are summed as integer multiples of this, so the result doesn't depend on summation order.
_PRECISION = 1e-6


def predict_labels(examples: DataFrame, rows: DataFrame) -> DataFrame:
    """Replace each row's `tokens` with the most likely label, `guess`, and its probability, `confidence`.

    Trains naive Bayes on `examples`, which has `tokens`, `label` and `weight` columns. The model is a DataFrame joined
    on token, so it scales to any number of labels and tokens. The remaining columns of `rows` must form a unique
    key. Predictions are deterministic. Both output columns are null if there are no examples.
    """
    key_cols = rows.drop("tokens").columns
    # Add the empty token to every example, so that its counts give the per-label example counts.
    exploded_tokens = "explode(array_union(tokens, array(''))) AS token"
    counts = (
        examples.selectExpr("label", "weight", exploded_tokens)
        .groupBy("label", "token")
        .agg(*aliased_columns(count="sum(weight)"))
    )
    counts = checkpointed(counts)
    total_aggs = aliased_columns(
        examples="sum(IF(token = '', count, 0))", tokens="sum(IF(token = '', 0, count))"
    )
    n_examples, n_tokens, majority_label = counts.agg(
        *total_aggs, expr("max(struct(count, label)).label")
    ).first()
    if majority_label is None:
        return rows.selectExpr(
            *key_cols, "string(NULL) AS guess", "double(NULL) AS confidence"
        )

    # Only tokens seen with a label raise its score. Among labels with no matching token, only the majority label can win.
    lift = f"{(1 - SMOOTHING) / SMOOTHING * n_tokens}D * count / tokens / overall"
    token_totals = counts.groupBy("token").agg(
        *aliased_columns(overall="sum(count)", demand="coalesce(avg(count), 0)")
    )
    gain = f"IF(token = '', 0, bigint(log1p({lift}) / {_PRECISION})) AS gain"
    model = (
        attach(
            attach(counts, counts.groupBy("label").agg(*total_aggs), "label"),
            token_totals,
            "token",
        )
        .filter((col("token") != "") | (col("label") == majority_label))
        .selectExpr("token", "label", "examples", "demand", gain)
    )
    # A frequent token has an entry for nearly every label. These are aggregated map-side, before any shuffle.
    scores = skew_aware_lookup_join(
        rows.selectExpr(*key_cols, exploded_tokens), model, "token"
    ).groupBy(*key_cols, "label", "examples")
    evidence = (
        f"sum(exp(score - best)) + ({n_examples} - sum(examples)) * exp(-max(best))"
    )
    return (
        scores.agg(*aliased_columns(score=f"ln(examples) + sum(gain) * {_PRECISION}"))
        .selectExpr("*", f"max(score) {over(*key_cols)} AS best")
        .groupBy(*key_cols)
        .agg(
            *aliased_columns(
                guess="max(struct(score, label)).label",
                confidence=f"round(1 / ({evidence}), 6)",
            )
        )
    )


def predict_page_topics(
    page_text: DataFrame,
    manifest: DataFrame,
    report_files: DataFrame,
    topic_spec: DataFrame,
    year: str,
) -> DataFrame:
    """Predict a topic from the words of each page in `year`'s documents, training on the listed pages of all other years."""
    documents = report_files.select(
        "doc", col("year").eqNullSafe(year).alias("held_out")
    )
    page_keys = page_text.select(*PAGE_KEY)
    required_pages = stored(
        page_keys.distinct()
        .join(join_listed_topics(page_keys, manifest, topic_spec), PAGE_KEY, "left")
        .join(documents, "doc")
        .selectExpr(
            *PAGE_KEY,
            "held_out",
            "IF(size(topics) = 1, get(topics, 0), NULL) AS listed_topic",
        )
        .filter("held_out OR listed_topic IS NOT NULL")
    )
    pages = checkpointed(
        deduplicate_pages(prefilter_by_key_hash(page_text, required_pages, PAGE_KEY))
        .join(required_pages, PAGE_KEY)
        .filter(f"{clean_text('text')} != ''")
        .selectExpr("* EXCEPT (text)", f"{distinct_words('text')} AS tokens")
    )
    examples = pages.filter("NOT held_out").selectExpr(
        "tokens", "listed_topic AS label", "1 AS weight"
    )
    return predict_labels(examples, pages.filter("held_out")).selectExpr(
        *PAGE_KEY, "listed_topic", "guess AS predicted_topic", "confidence"
    )


def predict_categories(published: DataFrame, first_year: int) -> DataFrame:
    """Predict a category for each row that has none or is from `first_year` onward, training on the other rows.

    A (name, unit) pair seen in training gets its most frequent category. Unseen pairs are classified by
    their words, character trigrams and unit, which is robust to typos and added qualifiers.
    """
    indicator_key = ["kpi", "unit"]
    rows = checkpointed(
        get_valid_rows(published)
        .selectExpr(
            "row_id",
            *indicator_key,
            "nullif(category, '') AS label",
            f"year < {first_year} AND category != '' AS is_example",
        )
        .distinct()
    )
    trigrams = "regexp_extract_all(concat(' ', lower(kpi), ' '), '(?s)(?=(...)).', 1)"
    tokens = f"concat({distinct_words('kpi')}, {trigrams}, array(concat('unit ', unit))) AS tokens"
    label_counts = checkpointed(
        rows.groupBy(
            *indicator_key, *aliased_columns(label="IF(is_example, label, NULL)")
        )
        .agg(*aliased_columns(weight="count(*)"))
        .selectExpr("*", tokens)
    )
    examples = label_counts.filter("label IS NOT NULL")
    majority_labels = examples.groupBy(*indicator_key).agg(
        *aliased_columns(
            usual="min_by(label, struct(-weight, label))",
            share="max(weight) / sum(weight)",
        )
    )
    predictions = (
        predict_labels(
            examples,
            label_counts.filter("label IS NULL").select(*indicator_key, "tokens"),
        )
        .join(majority_labels, indicator_key, "left")
        .selectExpr(
            *indicator_key,
            "coalesce(usual, guess) AS predicted_category",
            "coalesce(share, confidence) AS confidence",
        )
    )
    return attach(rows.filter("NOT is_example"), predictions, indicator_key).selectExpr(
        "row_id", "kpi", "label AS given_category", "predicted_category", "confidence"
    )
