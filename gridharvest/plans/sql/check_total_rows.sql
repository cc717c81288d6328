SELECT doc, page_block, engine, table_idx, col_no,
    max(value_num) FILTER (row_no = total_row) AS stated_total,
    round(sum(value_num) FILTER (row_no < total_row), 6) AS summed_total,
    (count(value_num) FILTER (row_no < total_row))::INT AS n_terms,
    (count(value_text) FILTER (row_no < total_row))::INT AS n_text,
    abs(stated_total - summed_total) <= 0.01 * abs(stated_total) + 0.0000005 AS agrees
FROM (
    SELECT *, min(row_no) FILTER (lower(kpi) = 'total')
        OVER (PARTITION BY doc, page_block, engine, table_idx) AS total_row
    FROM (${unpivot_grids})
)
GROUP BY doc, page_block, engine, table_idx, col_no
HAVING stated_total IS NOT NULL AND n_terms > 0
