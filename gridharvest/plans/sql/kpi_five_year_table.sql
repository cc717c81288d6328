SELECT issuer_id, table_name, kpi, unit, scope_boundary, last_year,
    max(value_num) FILTER (year = last_year) AS value_0,
    max(value_num) FILTER (year = last_year - 1) AS value_1,
    max(value_num) FILTER (year = last_year - 2) AS value_2,
    max(value_num) FILTER (year = last_year - 3) AS value_3,
    max(value_num) FILTER (year = last_year - 4) AS value_4,
    (count(value_num) FILTER (year >= last_year - 4))::INT AS n_years
FROM (SELECT *, max(year) OVER (PARTITION BY issuer_id) AS last_year FROM (${upsert_kpi_facts}))
GROUP BY ALL
HAVING n_years > 0
