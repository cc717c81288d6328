"""Detect and standardize spelling variants of indicator names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridharvest.functions.expressions import aliased_columns
from gridharvest.operators.graphs import find_connected_components
from gridharvest.operators.scaling import attach
from gridharvest.workspace import checkpointed


def explode_typo_patterns(forms: DataFrame) -> DataFrame:
    """Explode each row into one `pattern` per position at which its `form` could differ by one character.

    A pattern is the form with a wildcard that replaces a character or is inserted between two. Two distinct
    forms share a pattern if and only if they are one edit apart. Digits are never replaced, so "Tier 1" and
    "Tier 2" share no pattern. Patterns are hashed to keep them small for long forms.
    """
    edit_positions = (
        forms.selectExpr("*", "explode(sequence(0, length(form))) AS before")
        .selectExpr("*", "explode(array(0, 1)) AS width")
        .filter(
            "width = 0 OR before < length(form) AND substr(form, before + 1, 1) NOT BETWEEN '0' AND '9'"
        )
    )
    pattern_expr = (
        "concat(before, ' ', left(form, before), substr(form, before + width + 1))"
    )
    return edit_positions.selectExpr(
        "* EXCEPT (before, width)", f"unhex(md5({pattern_expr})) AS pattern"
    )


def build_typo_edges(forms: DataFrame) -> DataFrame:
    """Build edges (`a`, `b`) between `form_id` values that connect all distinct forms one edit apart.

    Forms that share a pattern are linked to a single representative rather than pairwise. They differ
    in only one character, so the group size is bounded by the size of the alphabet.
    """
    min_form_id = F.min("form_id").over(Window.partitionBy("pattern"))
    return explode_typo_patterns(forms).select(
        col("form_id").alias("a"), min_form_id.alias("b")
    )


def find_misspellings(
    forms: DataFrame, min_weight: int, min_weight_ratio: int = 10
) -> DataFrame:
    """Map each misspelled form (`a`) to the closest form (`b`) with at least `min_weight_ratio` times its `weight`.

    A misspelling has the same digits and an edit distance of at most two, or one for short forms. Two edits leave
    one of the correct form's three segments intact and barely shifted, so the segments serve as join keys
    (Li, Deng, Wang and Feng, 2011).
    """

    def segment_expr(shift: str) -> str:
        return f"substr(form, 1 + part * size div 3 + {shift}, (part + 1) * size div 3 - part * size div 3) AS piece"

    eligible_forms = forms.filter("length(form) >= 4").selectExpr(
        "*", "regexp_replace(form, '[^0-9]', '') AS digits"
    )
    join_keys = ["digits", "size", "part", "piece"]
    reference_segments = (
        eligible_forms.filter(
            f"weight >= {max(min_weight, min_weight_ratio)} AND length(form) >= 5"
        )
        .selectExpr("*", "length(form) AS size", "explode(array(0, 1, 2)) AS part")
        .selectExpr(
            *join_keys[:-1], segment_expr("0"), "form AS b", "weight AS b_weight"
        )
    )
    return (
        eligible_forms.selectExpr(
            "*", "explode(sequence(length(form) - 2, length(form) + 2)) AS size"
        )
        .selectExpr(
            "*",
            "stack(5, 0, 0, 1, -1, 1, 0, 1, 1, 2, length(form) - size) AS (part, shift)",
        )
        .selectExpr(*join_keys[:-1], segment_expr("shift"), "form AS a", "weight")
        .join(reference_segments, join_keys)
        .filter(
            f"b_weight >= {min_weight_ratio} * weight AND levenshtein(a, b, 2) BETWEEN 1 AND IF(size < 9, 1, 2)"
        )
        .groupBy("a")
        .agg(
            *aliased_columns(b="min_by(b, struct(levenshtein(a, b, 2), -b_weight, b))")
        )
    )


def standardize_labels(published: DataFrame) -> DataFrame:
    """Map each indicator name to the most frequent name in its connected component of typo and case variants."""
    labels = checkpointed(
        published.filter("kpi != ''")
        .groupBy("kpi")
        .agg(*aliased_columns(n_rows="count(DISTINCT row_id)"))
        .selectExpr("*", "lower(kpi) AS form", "unhex(md5(lower(kpi))) AS form_id")
    )
    components = find_connected_components(
        build_typo_edges(labels.select("form", "form_id").distinct())
    ).toDF("form_id", "group")
    grouped_labels = checkpointed(
        labels.join(components, "form_id", "left").selectExpr(
            "kpi", "n_rows", "coalesce(group, form_id) AS group"
        )
    )
    canonical_labels = grouped_labels.groupBy("group").agg(
        *aliased_columns(
            standard_kpi="min_by(kpi, struct(-n_rows, kpi))", group_size="count(*)"
        )
    )
    return attach(grouped_labels, canonical_labels, "group").drop("group")
