"""Reports on published KPI values."""

from pyspark.sql import DataFrame, SparkSession

from gridharvest.operators import comparisons, disclosure, facts, trends
from gridharvest.operators.spelling import standardize_labels
from gridharvest.plans.inputs import landed, read_landed_tables


def _read_published_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder, "published_kpis")


def _read_current_facts(spark: SparkSession, folder: str, *carried: str) -> DataFrame:
    return facts.get_current_facts(_read_published_kpis(spark, folder), *carried)


def diff_publications(spark: SparkSession, folder: str) -> DataFrame:
    """Return the values added, removed or changed between the two latest publications for each issuer and year."""
    return facts.diff_latest_publications(_read_published_kpis(spark, folder))


def convert_kpi_units(spark: SparkSession, folder: str) -> DataFrame:
    """Convert current values to base units so they are comparable across issuers and years."""
    converted = facts.convert_to_base_units(
        _read_current_facts(spark, folder), landed(spark, folder, "unit_factors")
    )
    return converted.selectExpr(
        *facts.FACT_KEY, "value_num", "status", "base_unit", "base_value"
    )


def dropped_disclosures(spark: SparkSession, folder: str) -> DataFrame:
    """Find values that an issuer disclosed in one year but not in the next."""
    published = _read_published_kpis(spark, folder)
    return trends.find_discontinued_series(
        facts.get_current_facts(published), facts.get_valid_rows(published)
    )


def flag_scale_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Flag values orders of magnitude from their series median, as caused by misparsed separators or merged cells."""
    return trends.find_scale_errors(_read_current_facts(spark, folder))


def kpi_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the year-over-year change for each current value."""
    return trends.compute_year_over_year(_read_current_facts(spark, folder))


def kpi_five_year_table(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each indicator's last five years into columns, the format used by reporting tools."""
    published = _read_published_kpis(spark, folder)
    return trends.pivot_recent_years(
        facts.get_current_facts(published), facts.get_valid_rows(published), years=5
    )


def forecast_kpi_values(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each indicator's trend and next-year forecast, for validating the next extraction."""
    return trends.compute_linear_forecasts(_read_current_facts(spark, folder))


def kpi_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up disclosure counts by year, pillar, category and topic, with subtotals for dashboards."""
    return disclosure.rollup_fact_counts(
        _read_current_facts(spark, folder, "pillar", "category")
    )


def approx_distinct_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct indicator names and issuers per topic, by year and across all years."""
    return disclosure.estimate_distinct_counts(_read_published_kpis(spark, folder))


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each indicator's quantiles across all issuers, as plausibility bounds for new values."""
    return disclosure.estimate_value_quantiles(_read_published_kpis(spark, folder))


def sector_peer_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each issuer's group-wide values against its sector peers."""
    versioned_facts = _read_current_facts(spark, folder, *facts.VERSION_FIELDS)
    return comparisons.rank_within_sector(
        versioned_facts, *read_landed_tables(spark, folder, "unit_factors", "issuers")
    )


def market_location_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Pair market-based and location-based values, and report the difference or which one is missing."""
    return comparisons.compute_market_location_gaps(_read_current_facts(spark, folder))


def carbon_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each issuer's direct carbon emissions per unit of revenue, alongside its sector's intensity."""
    versioned_facts = _read_current_facts(spark, folder, *facts.VERSION_FIELDS)
    return comparisons.compute_carbon_intensities(
        versioned_facts, *read_landed_tables(spark, folder, "unit_factors", "issuers")
    )


def cluster_kpi_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster spelling variants of indicator names and assign each cluster a canonical label."""
    return standardize_labels(_read_published_kpis(spark, folder))
