"""Compare facts across issuers, sectors and accounting methods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from gridharvest.functions.expressions import aliased_columns, quoted
from gridharvest.functions.labels import LOCATION_BASED, MARKET_BASED
from gridharvest.operators.facts import (
    INDICATOR_KEY,
    VERSION_EXPR,
    convert_to_base_units,
    get_latest_records,
    filter_numeric_facts,
)
from gridharvest.operators.scaling import (
    attach,
    with_global_row_number,
    compute_sorted_group_stats,
)
from gridharvest.workspace import checkpointed

GROUP_WIDE_SCOPE = "Group"
UNKNOWN_SECTOR = "unknown"
# (name, base unit) of the two KPIs used to compute carbon intensity.
EMISSIONS_KPI = ("Direct carbon releases", "tCO2e")
TURNOVER_KPI = ("Net turnover", "EUR m")


def _get_comparable_facts(facts: DataFrame, unit_factors: DataFrame) -> DataFrame:
    return convert_to_base_units(
        facts.filter(col("scope_boundary") == GROUP_WIDE_SCOPE), unit_factors
    ).filter("status = 'converted'")


def _with_sector(df: DataFrame, issuers: DataFrame) -> DataFrame:
    return df.join(issuers.select("issuer_id", "sector"), "issuer_id", "left").fillna(
        {"sector": UNKNOWN_SECTOR}
    )


def rank_within_sector(
    facts: DataFrame, unit_factors: DataFrame, issuers: DataFrame
) -> DataFrame:
    """Return each issuer's group-wide values with their sector rank and the sector median.

    Sectors can be heavily skewed, so ranks come from a global range-partitioned sort instead of a
    window partitioned by peer group.
    """
    metric_key = ["year", "table_name", "kpi", "base_unit"]
    peer_key = ["sector", *metric_key]
    latest = _with_sector(
        get_latest_records(
            _get_comparable_facts(facts, unit_factors),
            ["issuer_id", *metric_key],
            "base_value",
        ),
        issuers,
    )
    numbered = with_global_row_number(
        latest, [*peer_key, desc("base_value"), "issuer_id"], "place"
    )
    tie_positions = numbered.groupBy(*peer_key, "base_value").agg(
        F.min("place").alias("tie_place")
    )
    rank_stats = attach(
        tie_positions,
        compute_sorted_group_stats(numbered, peer_key, "base_value", "place"),
        peer_key,
    )
    return numbered.join(rank_stats, [*peer_key, "base_value"]).selectExpr(
        "issuer_id",
        *metric_key,
        "sector",
        "base_value",
        "size AS n_peers",
        "tie_place - first_place + 1 AS peer_rank",
        "median AS peer_median",
    )


def compute_carbon_intensities(
    facts: DataFrame, unit_factors: DataFrame, issuers: DataFrame
) -> DataFrame:
    """Compute direct carbon emissions per unit of turnover for each issuer and for its sector."""

    def latest_value_expr(kpi: str, base_unit: str) -> str:
        return f"max_by(base_value, {VERSION_EXPR}) FILTER (WHERE kpi = {quoted(kpi)} AND base_unit = {quoted(base_unit)})"

    issuer_metrics = (
        _get_comparable_facts(
            facts.filter(col("kpi").isin(EMISSIONS_KPI[0], TURNOVER_KPI[0])),
            unit_factors,
        )
        .groupBy("issuer_id", "year")
        .agg(
            *aliased_columns(
                releases=latest_value_expr(*EMISSIONS_KPI),
                turnover=latest_value_expr(*TURNOVER_KPI),
            )
        )
        .filter("releases >= 0 AND turnover > 0")
    )
    issuer_metrics = checkpointed(_with_sector(issuer_metrics, issuers))
    sector_metrics = issuer_metrics.groupBy("sector", "year").agg(
        *aliased_columns(sector_intensity="sum(releases) / sum(turnover)")
    )
    return attach(issuer_metrics, sector_metrics, ["sector", "year"]).selectExpr(
        "issuer_id",
        "year",
        "sector",
        "releases",
        "turnover",
        "releases / turnover AS intensity",
        "sector_intensity",
    )


def compute_market_location_gaps(facts: DataFrame) -> DataFrame:
    """Pair market-based and location-based values and compute their gap and ratio. `sides` shows which are present."""

    def scope_value_expr(scope: str) -> str:
        return f"max(IF(scope_boundary = {quoted(scope)}, value_num, NULL))"

    sides_expr = """CASE
        WHEN location_value IS NULL THEN 'market_only'
        WHEN market_value IS NULL THEN 'location_only'
        ELSE 'both' END"""
    return (
        filter_numeric_facts(facts)
        .filter(col("scope_boundary").isin(MARKET_BASED, LOCATION_BASED))
        .groupBy("issuer_id", "year", *INDICATOR_KEY)
        .agg(
            *aliased_columns(
                market_value=scope_value_expr(MARKET_BASED),
                location_value=scope_value_expr(LOCATION_BASED),
            )
        )
        .selectExpr(
            "*",
            f"{sides_expr} AS sides",
            "market_value - location_value AS gap",
            "try_divide(market_value, location_value) AS ratio",
        )
    )
