SELECT DISTINCT year, kpi, scope_boundary,
    count(*) OVER (PARTITION BY year, kpi) AS pair_rows,
    count(*) OVER (PARTITION BY year, kpi, scope_boundary) AS scope_rows
FROM (${extract_kpi_dataset})
QUALIFY pair_rows > 1
