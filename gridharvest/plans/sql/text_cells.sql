-- The parsers' cells, and each page's lines as the cells of a grid with one column.
SELECT doc, page_block, engine, table_idx, source_page, row_idx, col_idx, text
FROM raw_cells
WHERE engine IN ('lattice', 'stream')
UNION ALL
SELECT doc, page_no::VARCHAR, 'text', 0, page_no::VARCHAR, line_no::INT, 0, line FROM (${page_lines})
