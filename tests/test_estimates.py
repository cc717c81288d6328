"""Tests for sketch-based estimates, compared with exact results."""

import math

import pytest

from gridharvest.operators.cells import find_frequent_units
from gridharvest.operators.disclosure import (
    estimate_distinct_counts,
    estimate_value_quantiles,
)
from gridharvest.plans.cells import approx_frequent_units
from gridharvest.plans.equivalent_sql import equivalent_sql
from gridharvest.sources.tables import read_table
from tests.support import create_df, make_raw_cells, open_duckdb, to_sorted_tuples


@pytest.fixture(scope="module")
def published(spark, landed):
    """Return the sample rows plus one KPI with far more distinct values and issuers than a sketch retains."""
    high_cardinality_df = spark.range(100_000).selectExpr(
        "id + 1000000 AS row_id",
        "id AS issuer_id",
        "string(2000 + id % 2) AS year",
        "'large' AS table_name",
        "'Total' AS kpi",
        "string(id * 7919 % 100003) AS value",
    )
    return read_table(spark, landed, "published_kpis").unionByName(
        high_cardinality_df, allowMissingColumns=True
    )


def test_distinct_counts_are_within_five_percent(published):
    kpis, issuers = {}, {}
    for table_name, year, kpi, issuer_id in (
        published.fillna("").select("table_name", "year", "kpi", "issuer_id").collect()
    ):
        for group in ((table_name, False, year), (table_name, True, "")):
            kpis.setdefault(group, set()).update([kpi] if kpi else [])
            issuers.setdefault(group, set()).add(issuer_id)
    estimates = {
        row[:3]: row[3:]
        for row in to_sorted_tuples(estimate_distinct_counts(published))
    }
    assert estimates.keys() == kpis.keys()
    for group, estimate in estimates.items():
        assert estimate == pytest.approx(
            (len(kpis[group]), len(issuers[group])), rel=0.05, abs=2
        )


def test_quantiles_are_observed_values_within_one_percent_rank_error(published, duck):
    exact_rows = duck.execute(
        f"""SELECT (table_name, kpi, unit), list(value_num ORDER BY value_num) FROM ({equivalent_sql("typed_rows")})
        WHERE status = 'LOADED' AND value_num IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    values = dict(exact_rows) | {
        ("large", "Total", ""): sorted(n * 7919 % 100003 for n in range(100_000))
    }
    estimates = {
        row[:3]: row[3:]
        for row in to_sorted_tuples(estimate_value_quantiles(published))
    }
    assert estimates.keys() == values.keys()
    for group, (n, *quantiles) in estimates.items():
        assert n == len(values[group])
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles):
            assert (
                estimate
                in values[group][
                    max(math.floor((probability - 0.01) * n) - 1, 0) : math.ceil(
                        (probability + 0.01) * n
                    )
                ]
            )


def test_returns_all_frequent_units_and_excludes_rare_ones(spark, test_data):
    input_dir = str(test_data / "sf0.01")
    connection = open_duckdb(input_dir)
    unit_counts_sql = f"SELECT unit, count(*) FROM ({equivalent_sql('parse_cell_values')}) WHERE unit IS NOT NULL GROUP BY unit"
    exact_counts = dict(connection.execute(unit_counts_sql).fetchall())
    known_units = {
        unit
        for (unit,) in connection.execute("SELECT unit FROM unit_factors").fetchall()
    }
    total = sum(exact_counts.values())
    results = approx_frequent_units(spark, input_dir).collect()
    assert {unit for unit, n in exact_counts.items() if n >= 0.005 * total} <= {
        row.unit for row in results
    }
    for unit, estimate, is_known in results:
        assert (
            exact_counts[unit] >= 0.004 * total
            and abs(estimate - exact_counts[unit]) <= 0.001 * total
        )
        assert is_known == (unit in known_units)


@pytest.mark.parametrize("cells", [[], ["1", "words", "2¹"]])
def test_frequent_units_is_empty_when_cells_have_no_units(spark, cells):
    assert (
        find_frequent_units(
            create_df(spark, "raw_cells", make_raw_cells([cells])),
            create_df(spark, "unit_factors", []),
        ).collect()
        == []
    )
