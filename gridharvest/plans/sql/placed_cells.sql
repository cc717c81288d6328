-- Each non-empty cell with its new position and the layout of its grid.
WITH paged AS (
    SELECT * EXCLUDE (source_page),
        dense_rank() OVER (ORDER BY doc, page_block, engine, table_idx) AS grid,
        min(source_page) OVER (PARTITION BY doc, page_block, engine, table_idx) AS source_page
    FROM (${read_cells})
), numbered AS (
    SELECT *,
        (dense_rank() OVER (PARTITION BY grid ORDER BY row_idx) - 1)::INT AS row_no,
        (dense_rank() OVER (PARTITION BY grid ORDER BY col_idx) - 1)::INT AS col_no,
        sum(number_like::INT) OVER (PARTITION BY grid, row_idx) AS row_numbers,
        sum((NOT number_like)::INT) OVER (PARTITION BY grid, row_idx) AS row_others
    FROM paged
    WHERE text <> ''
), sizes AS (
    SELECT grid, max(row_no) + 1 AS n_rows, max(col_no) + 1 AS n_cols,
        coalesce(
            min(greatest(row_no, 1)) FILTER (row_no < 5 AND row_numbers >= 2 AND row_numbers >= row_others),
            least(5, n_rows)
        ) AS header_rows,
        n_rows - header_rows AS body_rows
    FROM numbered
    GROUP BY grid
), headed AS (
    SELECT *, row_no = min(row_no) OVER (PARTITION BY grid, col_no, text) AS first_in_column
    FROM numbered JOIN sizes USING (grid)
), judged AS (
    SELECT grid, col_no,
        coalesce(
            string_agg(text, ' ' ORDER BY row_no) FILTER (row_no < header_rows AND first_in_column),
            'column_' || (col_no + 1)
        ) AS label,
        (sum((NOT numeric_looking)::INT) FILTER (row_no >= header_rows))::INT AS score
    FROM headed
    GROUP BY grid, col_no
)
SELECT *
FROM headed JOIN (
    SELECT *, first_value(col_no) OVER (PARTITION BY grid ORDER BY score DESC NULLS LAST, col_no) AS kpi_col FROM judged
) USING (grid, col_no)
