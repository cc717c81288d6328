WITH linked AS (
    SELECT *, coalesce(page_no = lag(page_no) OVER w + 1 AND labels = lag(labels) OVER w, false) AS continues
    FROM (${usable_grids})
    WINDOW w AS (PARTITION BY doc, page_block, engine ORDER BY table_idx)
), chained AS (
    SELECT *, sum((NOT continues)::INT) OVER (PARTITION BY doc, page_block, engine ORDER BY table_idx) AS chain_no
    FROM linked
)
SELECT doc, page_block, engine, table_idx,
    min(table_idx) OVER w AS first_table_idx,
    (row_number() OVER w)::INT AS piece_no,
    (count(*) OVER (PARTITION BY doc, page_block, engine, chain_no))::INT AS n_pieces,
    (sum(body_rows) OVER w - body_rows)::BIGINT AS rows_before
FROM chained
WINDOW w AS (PARTITION BY doc, page_block, engine, chain_no ORDER BY table_idx)
