WITH facts AS (FROM (${upsert_kpi_facts}) WHERE value_num IS NOT NULL)
SELECT issuer_id, table_name, kpi, unit, scope_boundary, year, f.value_num, p.value_num AS previous_value,
    f.value_num - p.value_num AS change_abs, 100 * change_abs / nullif(abs(p.value_num), 0) AS change_pct
FROM facts f
LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM facts) p
    USING (issuer_id, table_name, kpi, unit, scope_boundary, year)
