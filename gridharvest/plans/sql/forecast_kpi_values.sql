SELECT * EXCLUDE (rise, next_value, noise),
    CASE WHEN abs(rise) < noise THEN 0 ELSE rise END AS slope,
    CASE WHEN abs(next_value) < noise THEN 0 ELSE next_value END AS forecast
FROM (
    SELECT issuer_id, table_name, kpi, unit, scope_boundary, count(*)::INT AS n_years, max(year) + 1 AS forecast_year,
        covar_pop(value_num, year) / var_pop(year) AS rise,
        avg(value_num) + rise * (forecast_year - avg(year)) AS next_value,
        1e-8 * max(abs(value_num)) AS noise
    FROM (${upsert_kpi_facts})
    WHERE value_num IS NOT NULL
    GROUP BY issuer_id, table_name, kpi, unit, scope_boundary
    HAVING n_years >= 3
)
