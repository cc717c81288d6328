SELECT issuer_id, table_name, kpi, unit, scope_boundary, year, value_num, series_median,
    value_num / series_median AS ratio, CASE WHEN ratio > 100 THEN 'high' ELSE 'low' END AS direction, n_years
FROM (
    SELECT *, median(value_num) OVER series AS series_median, (count(*) OVER series)::INT AS n_years
    FROM (${upsert_kpi_facts})
    WHERE value_num > 0
    WINDOW series AS (PARTITION BY issuer_id, table_name, kpi, unit, scope_boundary)
)
WHERE n_years >= 4 AND (ratio > 100 OR ratio < 0.01)
