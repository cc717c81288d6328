WITH cells AS (${placed_cells})
SELECT r.doc, r.page_block, r.engine, r.table_idx, r.row_no, r.row_idx,
    list(coalesce(text, '') ORDER BY c.col_no) AS cells
FROM (SELECT DISTINCT grid, doc, page_block, engine, table_idx, row_no, row_idx FROM cells) r
JOIN (SELECT DISTINCT grid, col_no FROM cells) c USING (grid)
LEFT JOIN cells USING (grid, row_no, col_no)
GROUP BY ALL
