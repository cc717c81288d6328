WITH all_cells AS (${text_cells}), body AS (
    WITH raw_cells AS (FROM all_cells)
    SELECT doc, page_block, engine, table_idx, row_no, labels, cells
    FROM (${compact_grids}) JOIN (${usable_grids}) USING (doc, page_block, engine, table_idx)
    WHERE row_no >= header_rows
)
SELECT manifest_pos, block_pos, table_no, row_no, doc,
    concat_ws('_', year, table_name, CASE WHEN engine = 'text' THEN source_page ELSE block_name END, table_no)
        AS file_stem,
    labels, cells, year, pillar, category, source_page, table_name
FROM (${run_tables}) JOIN body USING (doc, page_block, engine, table_idx)
