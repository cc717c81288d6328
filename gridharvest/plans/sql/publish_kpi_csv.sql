SELECT row_number() OVER (ORDER BY manifest_pos, block_pos, table_no, row_no, col_no) AS record_no,
    year, pillar, category, kpi, unit, coalesce(value_text, value_num::VARCHAR) AS value,
    scope_boundary, notes, source_page, table_name
FROM (${extract_kpi_dataset})
