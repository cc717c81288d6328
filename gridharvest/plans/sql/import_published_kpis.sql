SELECT row_id, issuer_id, status, year, table_name, kpi, unit, scope_boundary, value_num, value_text
FROM (${typed_rows})
