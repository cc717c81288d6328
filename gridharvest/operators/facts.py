"""Convert published string-typed rows into typed facts: the current value for each series and year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    collect_list,
    desc,
    expr,
    map_from_entries,
    row_number,
    transform,
    try_element_at,
)

from gridharvest.functions.expressions import aliased_columns
from gridharvest.functions.numbers import four_digit_year, machine_number
from gridharvest.functions.text import fill_nulls_with_empty, coalesce_empty
from gridharvest.operators.scaling import MAX_INLINE_ROWS, attach, inline_if_small

INDICATOR_KEY = ["table_name", "kpi", "unit"]
# Years have four digits, so a series has at most 10,000 facts and is safe to use as a window partition.
SERIES_KEY = ["issuer_id", *INDICATOR_KEY, "scope_boundary"]
FACT_KEY = [*SERIES_KEY, "year"]
# Sort key for the versions of a fact; the greatest is the latest.
VERSION_FIELDS = ["published_at", "row_id"]
VERSION_EXPR = f"struct({', '.join(VERSION_FIELDS)})"
LOADED = "LOADED"


def with_load_status(published: DataFrame) -> DataFrame:
    """Add a `status` column to published rows: `LOADED`, or the reason the row is rejected."""
    status_expr = f"""CASE
        WHEN {four_digit_year("year")} IS NULL THEN 'BAD_YEAR'
        WHEN {coalesce_empty("kpi")} = '' THEN 'NO_KPI'
        ELSE '{LOADED}' END"""
    return published.selectExpr("*", f"{status_expr} AS status")


def cast_published_rows(published: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Cast `year` to a number, replace null strings with empty ones and split `value` into `value_num` or `value_text`."""
    typed_rows = published.selectExpr(
        "row_id",
        "issuer_id",
        *passthrough_columns,
        f"{four_digit_year('year')} AS year",
        *fill_nulls_with_empty(
            *INDICATOR_KEY,
            "scope_boundary",
            "pillar",
            "category",
            "notes",
            "source_page",
            "value",
        ),
        "published_at",
        f"{machine_number('value')} AS value_num",
    )
    return typed_rows.selectExpr(
        "* EXCEPT (value)", "IF(value_num IS NULL, value, NULL) AS value_text"
    )


def get_valid_rows(published: DataFrame) -> DataFrame:
    """Return the typed rows that have a valid year and an indicator name. Duplicates are not removed."""
    return cast_published_rows(
        with_load_status(published).filter(f"status = '{LOADED}'")
    )


def get_latest_records(df: DataFrame, keys: list[str], *columns: str) -> DataFrame:
    """Return `columns` from the latest version of each key."""
    latest = df.groupBy(*keys).agg(
        *aliased_columns(latest=f"max_by(struct({', '.join(columns)}), {VERSION_EXPR})")
    )
    return latest.selectExpr(*keys, "latest.*")


def get_current_facts(published: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the latest `value_num` and `passthrough_columns` for each series and year."""
    return get_latest_records(
        get_valid_rows(published), FACT_KEY, "value_num", *passthrough_columns
    )


def filter_numeric_facts(facts: DataFrame) -> DataFrame:
    """Keep only the facts that have a numeric value."""
    return facts.filter("value_num IS NOT NULL")


def filter_new_or_updated(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep the incoming facts that have a new key or a later version than the existing fact."""
    joined = incoming.join(
        existing.selectExpr(*FACT_KEY, f"{VERSION_EXPR} AS held_version"),
        FACT_KEY,
        "left",
    )
    return joined.filter(f"held_version IS NULL OR held_version < {VERSION_EXPR}").drop(
        "held_version"
    )


def diff_latest_publications(published: DataFrame) -> DataFrame:
    """Return the facts added, removed or changed between the last two publications for each issuer and year."""
    valid_rows = get_valid_rows(published)
    issuer_year_key = ["issuer_id", "year"]
    recency_window = Window.partitionBy(*issuer_year_key).orderBy(desc("published_at"))
    last_two_publications = (
        valid_rows.select(*issuer_year_key, "published_at")
        .distinct()
        .withColumn("age", row_number().over(recency_window))
        .filter("age <= 2")
        .groupBy(*issuer_year_key)
        .agg(*aliased_columns(old_at="min(published_at)", new_at="max(published_at)"))
        .filter("old_at < new_at")
    )

    def value_at(timestamp_column: str) -> str:
        return f"max_by(struct(value_num, value_text), row_id) FILTER (WHERE published_at = {timestamp_column})"

    return (
        attach(valid_rows, last_two_publications, issuer_year_key)
        .filter("published_at >= old_at")
        .groupBy(*FACT_KEY)
        .agg(*aliased_columns(old=value_at("old_at"), new=value_at("new_at")))
        .filter(
            "NOT (old.value_num <=> new.value_num AND old.value_text <=> new.value_text)"
        )
        .selectExpr(
            *FACT_KEY,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
            "old.value_num AS old_num",
            "old.value_text AS old_text",
            "new.value_num AS new_num",
            "new.value_text AS new_text",
        )
    )


def convert_to_base_units(
    facts: DataFrame, unit_factors: DataFrame, inline_rows: int = MAX_INLINE_ROWS
) -> DataFrame:
    """Return numeric facts with `status`, `base_unit` and `base_value`. Conversion requires exactly one known unit part.

    A conversion table of up to `inline_rows` rows is inlined as a map lookup. A larger one is joined to the distinct units.
    """
    numeric_facts = filter_numeric_facts(facts)
    unit_parts_expr = "array_distinct(split(unit, '; '))"
    conversions = unit_factors.selectExpr(
        "unit AS part", "struct(base_unit, factor) AS conversion"
    )
    inlined = inline_if_small(conversions, inline_rows)
    if inlined is not None:
        lookup = map_from_entries(inlined)
        part_conversions = transform(
            expr(unit_parts_expr), lambda part: try_element_at(lookup, part)
        )
        matched = numeric_facts.withColumn("known", array_compact(part_conversions))
    else:
        conversions_per_unit = (
            numeric_facts.select("unit")
            .distinct()
            .selectExpr("unit", f"explode({unit_parts_expr}) AS part")
            .join(conversions, "part", "left")
            .groupBy("unit")
            .agg(collect_list("conversion").alias("known"))
        )
        matched = attach(numeric_facts, conversions_per_unit, "unit")
    return matched.selectExpr(
        "* EXCEPT (known)",
        "CASE size(known) WHEN 0 THEN 'unknown' WHEN 1 THEN 'converted' ELSE 'ambiguous' END AS status",
        "IF(size(known) = 1, get(known, 0).base_unit, NULL) AS base_unit",
        "IF(size(known) = 1, value_num * get(known, 0).factor, NULL) AS base_value",
    )
