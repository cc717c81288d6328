"""Disclosure counts and value distributions across all issuers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import hll_sketch_agg

from gridharvest.functions.expressions import aliased_columns
from gridharvest.functions.text import fill_nulls_with_empty
from gridharvest.operators.facts import (
    INDICATOR_KEY,
    filter_numeric_facts,
    get_valid_rows,
)

DASHBOARD_LEVELS = ["year", "pillar", "category", "table_name"]
# 2^14 HyperLogLog registers give a standard error below 1%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def rollup_fact_counts(facts: DataFrame) -> DataFrame:
    """Compute exact counts of facts, issuers and indicator names for `DASHBOARD_LEVELS` and all their subtotals.

    Facts are pre-aggregated at the finest grain, once by issuer and once by indicator name, so only
    those rows are expanded for each rollup level.
    """
    preaggregated = (
        facts.groupingSets(
            [[*DASHBOARD_LEVELS, "issuer_id"], [*DASHBOARD_LEVELS, "kpi"]],
            *DASHBOARD_LEVELS,
            "issuer_id",
            "kpi",
        )
        .agg(*aliased_columns(n_facts="count(*)", numeric_facts="count(value_num)"))
        .selectExpr("*", "issuer_id IS NOT NULL AS is_issuer")
    )
    entity_key = ["is_issuer", "issuer_id", "kpi"]
    grouping_sets = [
        [*DASHBOARD_LEVELS[:depth], *entity_key]
        for depth in range(len(DASHBOARD_LEVELS) + 1)
    ]
    depth_expr = " + ".join(f"int({level} IS NOT NULL)" for level in DASHBOARD_LEVELS)
    return (
        preaggregated.groupingSets(grouping_sets, *DASHBOARD_LEVELS, *entity_key)
        .agg(
            *aliased_columns(n_facts="sum(n_facts)", numeric_facts="sum(numeric_facts)")
        )
        .groupBy(*DASHBOARD_LEVELS)
        .agg(
            *aliased_columns(
                n_facts="sum(n_facts) FILTER (WHERE is_issuer)",
                numeric_facts="sum(numeric_facts) FILTER (WHERE is_issuer)",
                n_issuers="count(issuer_id)",
                n_kpis="count(kpi)",
            )
        )
        .selectExpr(f"{depth_expr} AS depth", "*")
    )


def estimate_distinct_counts(published: DataFrame) -> DataFrame:
    """Estimate distinct indicator names and issuers per topic and year, merging the yearly HLL sketches for overall totals."""
    yearly_sketches = (
        published.selectExpr(
            "issuer_id",
            "nullif(kpi, '') AS kpi",
            *fill_nulls_with_empty("table_name", "year"),
        )
        .groupBy("table_name", "year")
        .agg(
            hll_sketch_agg("kpi", SKETCH_BITS).alias("kpis"),
            hll_sketch_agg("issuer_id", SKETCH_BITS).alias("issuers"),
        )
    )
    return (
        yearly_sketches.selectExpr(
            "table_name",
            "stack(2, false, year, true, '') AS (all_years, year)",
            "kpis",
            "issuers",
        )
        .groupBy("table_name", "all_years", "year")
        .agg(
            *aliased_columns(
                distinct_kpis="hll_sketch_estimate(hll_union_agg(kpis))",
                distinct_issuers="hll_sketch_estimate(hll_union_agg(issuers))",
            )
        )
    )


def estimate_value_quantiles(published: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of all numeric values ever published for each indicator."""
    values = (
        filter_numeric_facts(get_valid_rows(published))
        .selectExpr("row_id", *INDICATOR_KEY, "value_num")
        .distinct()
    )
    quantiles_expr = (
        f"percentile_approx(value_num, array(0.05, 0.5, 0.95), {PERCENTILE_ACCURACY})"
    )
    return (
        values.groupBy(*INDICATOR_KEY)
        .agg(*aliased_columns(n_values="count(*)", quantiles=quantiles_expr))
        .selectExpr(
            *INDICATOR_KEY,
            "n_values",
            "quantiles[0] AS p05",
            "quantiles[1] AS p50",
            "quantiles[2] AS p95",
        )
    )
