SELECT DISTINCT doc, page_block, engine, table_idx, n_rows, n_cols, header_rows, body_rows FROM (${placed_cells})
