SELECT issuer_id, table_name, kpi, unit, scope_boundary, year,
    pillar, category, value_num, value_text, row_id, published_at
FROM (${typed_rows})
WHERE status = 'LOADED'
QUALIFY row_number() OVER (
    PARTITION BY issuer_id, table_name, kpi, unit, scope_boundary, year ORDER BY published_at DESC, row_id DESC
) = 1
