SELECT doc, page_block, engine, table_idx, row_idx, col_idx, text AS clean_text FROM (${read_cells})
