SELECT manifest_pos, block_pos, table_no, doc, table_name, engine, source_page, body_rows FROM (${chosen_tables})
