WITH facts AS (${upsert_kpi_facts})
SELECT issuer_id, table_name, kpi, unit, scope_boundary, f.year + 1 AS year, f.value_num AS previous_value,
    CASE WHEN bool_or(o.year = f.year + 1) THEN 'text' ELSE 'absent' END AS reason,
    min(o.year) FILTER (o.year > f.year AND o.value_num IS NOT NULL) AS resumed_year
FROM facts f JOIN facts o USING (issuer_id, table_name, kpi, unit, scope_boundary)
WHERE f.value_num IS NOT NULL AND EXISTS (FROM facts r WHERE r.issuer_id = f.issuer_id AND r.year = f.year + 1)
GROUP BY issuer_id, table_name, kpi, unit, scope_boundary, f.year, f.value_num
HAVING resumed_year IS DISTINCT FROM f.year + 1
