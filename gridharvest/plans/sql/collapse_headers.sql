SELECT DISTINCT doc, page_block, engine, table_idx, col_no, col_idx, label FROM (${placed_cells})
