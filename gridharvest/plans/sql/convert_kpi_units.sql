SELECT issuer_id, table_name, kpi, unit, scope_boundary, year, value_num, status, base_unit, base_value
FROM (${converted_facts})
