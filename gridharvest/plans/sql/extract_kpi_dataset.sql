WITH all_cells AS (${text_cells}), tables AS (
    SELECT *, nullif((notes).${cleaned}, '') AS clean_notes FROM (${run_tables})
)
SELECT manifest_pos, block_pos, table_no, row_no, col_no, doc, year, pillar, category, kpi, unit, value_num, value_text,
    scope_boundary, concat_ws('; ', clean_notes, nullif(cell_note, clean_notes)) AS notes, source_page, table_name
FROM tables
JOIN (WITH raw_cells AS (FROM all_cells) FROM (${unpivot_grids})) USING (doc, page_block, engine, table_idx)
