"""Time series analysis of KPI facts across years."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lead, median

from gridharvest.functions.expressions import aliased_columns
from gridharvest.functions.numbers import percent_change
from gridharvest.operators.facts import FACT_KEY, SERIES_KEY, filter_numeric_facts
from gridharvest.operators.scaling import attach

# A value this many times above or below its series median is probably a parsing error.
SCALE_ERROR_FACTOR = 100
MIN_YEARS_FOR_MEDIAN = 4
MIN_YEARS_FOR_TREND = 3
# Fitted values below this fraction of the series' largest absolute value are treated as floating-point noise.
NOISE_RELATIVE_TOLERANCE = 1e-8
# Regress on offsets from this year, which loses less precision than using four-digit years.
BASE_YEAR = 2020


def compute_year_over_year(facts: DataFrame) -> DataFrame:
    """Return each numeric fact with its absolute and percent change from the immediately preceding year."""
    previous_year_window = (
        Window.partitionBy(*SERIES_KEY).orderBy("year").rangeBetween(-1, -1)
    )
    return (
        filter_numeric_facts(facts)
        .withColumn("previous_value", F.max("value_num").over(previous_year_window))
        .selectExpr(
            *FACT_KEY,
            "value_num",
            "previous_value",
            "value_num - previous_value AS change_abs",
            f"{percent_change('previous_value', 'value_num')} AS change_pct",
        )
    )


def find_discontinued_series(facts: DataFrame, issuer_years: DataFrame) -> DataFrame:
    """Find series with a numeric value in one year but none in the next, even though the issuer reported that year.

    `issuer_years` must contain at least one (`issuer_id`, `year`) row for each year in which an issuer has facts.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    numeric_year_expr = "IF(value_num IS NULL, NULL, year)"
    gaps = (
        facts.withColumns(
            {
                "next_year": lead("year").over(series_window),
                "resumed_year": expr(f"lead({numeric_year_expr}) IGNORE NULLS").over(
                    series_window
                ),
            }
        )
        .filter("value_num IS NOT NULL AND resumed_year IS DISTINCT FROM year + 1")
        .selectExpr(
            *SERIES_KEY,
            "year + 1 AS year",
            "value_num AS previous_value",
            "IF(next_year = year + 1, 'text', 'absent') AS reason",
            "resumed_year",
        )
    )
    reported_years = issuer_years.select("issuer_id", "year").distinct()
    return attach(gaps, reported_years, ["issuer_id", "year"], "left_semi").selectExpr(
        *gaps.columns
    )


def find_scale_errors(facts: DataFrame) -> DataFrame:
    """Find positive values that differ from their series median by orders of magnitude."""
    series_window = Window.partitionBy(*SERIES_KEY)
    return (
        facts.filter("value_num > 0")
        .withColumns(
            {
                "series_median": median("value_num").over(series_window),
                "n_years": count("*").over(series_window),
            }
        )
        .selectExpr("*", "value_num / series_median AS ratio")
        .filter(f"n_years >= {MIN_YEARS_FOR_MEDIAN}")
        .filter(f"ratio NOT BETWEEN 1 / {SCALE_ERROR_FACTOR} AND {SCALE_ERROR_FACTOR}")
        .selectExpr(
            *FACT_KEY,
            "value_num",
            "series_median",
            "ratio",
            "IF(ratio > 1, 'high', 'low') AS direction",
            "int(n_years) AS n_years",
        )
    )


def pivot_recent_years(
    facts: DataFrame, issuer_years: DataFrame, years: int = 5
) -> DataFrame:
    """Pivot to one row per series, with `value_0` for the issuer's latest year, `value_1` for the year before, etc."""
    latest_years = issuer_years.groupBy("issuer_id").agg(
        F.max("year").alias("last_year")
    )
    value_exprs = {
        f"value_{offset}": f"max(IF(year = last_year - {offset}, value_num, NULL))"
        for offset in range(years)
    }
    return (
        attach(filter_numeric_facts(facts), latest_years, "issuer_id")
        .filter(f"year > last_year - {years}")
        .groupBy(*SERIES_KEY, "last_year")
        .agg(*aliased_columns(**value_exprs, n_years="int(count(*))"))
    )


def compute_linear_forecasts(facts: DataFrame) -> DataFrame:
    """Fit a least-squares trend to each series and forecast the year after its last observation."""
    fits = (
        filter_numeric_facts(facts)
        .groupBy(*SERIES_KEY)
        .agg(
            *aliased_columns(
                n_years="int(count(*))",
                forecast_year="max(year) + 1",
                slope=f"regr_slope(value_num, year - {BASE_YEAR})",
                mean_value="avg(value_num)",
                years_ahead=f"max(year) + 1 - {BASE_YEAR} - avg(year - {BASE_YEAR})",
                noise=f"{NOISE_RELATIVE_TOLERANCE} * max(abs(value_num))",
            )
        )
        .filter(f"n_years >= {MIN_YEARS_FOR_TREND}")
        .selectExpr("*", "mean_value + slope * years_ahead AS forecast")
    )
    denoised_exprs = [
        f"IF(abs({column}) < noise, 0, {column}) AS {column}"
        for column in ("slope", "forecast")
    ]
    return fits.selectExpr(*SERIES_KEY, "n_years", "forecast_year", *denoised_exprs)
