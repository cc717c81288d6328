SELECT DISTINCT doc, page_block, engine, table_idx, col_no, label, score
FROM (${placed_cells})
WHERE body_rows > 0 AND col_no = kpi_col
