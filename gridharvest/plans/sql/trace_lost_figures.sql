WITH extended AS (${extend_manifest}), listed AS (
    WITH manifest AS (FROM extended) SELECT DISTINCT doc, page_block FROM (${split_page_blocks})
), taken AS (
    SELECT DISTINCT doc, page_block, engine AS taken FROM (${run_tables}) WHERE engine <> 'text'
), numbers AS (
    FROM (${unpivot_grids}) SEMI JOIN (${run_tables}) USING (doc, page_block, engine, table_idx)
    WHERE value_num IS NOT NULL
), cells AS (
    SELECT *, bool_or(col_no = kpi_col) OVER (PARTITION BY grid, row_no) AS has_label FROM (${placed_cells})
)
SELECT doc, page_block, engine, table_idx, row_idx, col_idx, own.source_page, text AS clean_text,
    CASE
        WHEN body_rows = 0 THEN 'NO_BODY'
        WHEN row_no < header_rows THEN 'IN_HEADER'
        WHEN col_no = kpi_col AND n_cols > 1 THEN 'AS_LABEL'
        WHEN NOT has_label THEN 'NO_LABEL'
        ELSE 'UNREADABLE'
    END AS reason
FROM cells
JOIN listed USING (doc, page_block)
LEFT JOIN taken USING (doc, page_block)
JOIN (SELECT DISTINCT * EXCLUDE (text, landed_at) FROM raw_cells) AS own
    USING (doc, page_block, engine, table_idx, row_idx, col_idx)
ANTI JOIN numbers USING (doc, page_block, engine, table_idx, row_no, col_no)
WHERE engine IN ('lattice', 'stream') AND coalesce(taken, engine) = engine AND numeric_looking
    AND NOT (row_no < header_rows AND regexp_full_match(text, '(19|20)[0-9]{2}'))
