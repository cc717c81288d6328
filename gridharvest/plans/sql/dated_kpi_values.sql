WITH cells AS (${placed_cells}), by_label AS (
    SELECT DISTINCT doc, page_block, engine, table_idx, col_no, 'label' AS year_source, -1 AS year_row,
        try_cast(regexp_extract(label, '(^|[^0-9])((19|20)[0-9]{2})([^0-9]|\z)', 2) AS INT) AS value_year
    FROM cells
    WHERE value_year IS NOT NULL
), by_row AS (
    SELECT doc, page_block, engine, table_idx, col_no, 'year_row', row_no, text::INT
    FROM cells ANTI JOIN by_label USING (doc, page_block, engine, table_idx)
    WHERE row_no = header_rows AND regexp_full_match(text, '(19|20)[0-9]{2}')
    QUALIFY count(*) OVER (PARTITION BY grid) >= 2
)
SELECT doc, page_block, engine, table_idx, row_no, col_no, kpi, unit, value_num, value_year, year_source
FROM (${unpivot_grids})
JOIN (FROM by_label UNION ALL FROM by_row) USING (doc, page_block, engine, table_idx, col_no)
WHERE value_num IS NOT NULL AND row_no <> year_row
