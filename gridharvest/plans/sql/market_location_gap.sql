WITH facts AS (FROM (${upsert_kpi_facts}) WHERE value_num IS NOT NULL)
SELECT issuer_id, year, table_name, kpi, unit, m.value_num AS market_value, l.value_num AS location_value,
    CASE WHEN l.value_num IS NULL THEN 'market_only' WHEN m.value_num IS NULL THEN 'location_only' ELSE 'both' END
        AS sides,
    m.value_num - l.value_num AS gap, m.value_num / nullif(l.value_num, 0) AS ratio
FROM (FROM facts WHERE scope_boundary = 'market-based') m
FULL JOIN (FROM facts WHERE scope_boundary = 'location-based') l USING (issuer_id, year, table_name, kpi, unit)
