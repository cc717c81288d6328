SELECT doc, page_block, engine, table_idx, row_idx, col_idx, value_num, unit, note
FROM (${read_cells})
WHERE text <> ''
