-- The grids that have a body.
SELECT doc, page_block, engine, table_idx, source_page, header_rows, body_rows,
    CASE WHEN regexp_full_match(source_page, '[0-9]{1,9}') THEN source_page::BIGINT END AS page_no,
    list(label ORDER BY col_no) AS labels
FROM (
    SELECT DISTINCT doc, page_block, engine, table_idx, source_page, header_rows, body_rows, col_no, label
    FROM (${placed_cells})
    WHERE body_rows > 0
)
GROUP BY ALL
