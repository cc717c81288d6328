-- The tables that each block takes. A text table's grid is named like those of text_cells.
WITH blocks AS (${split_page_blocks}), offered AS (
    SELECT manifest_pos, block_pos, doc, page_block, engine, table_idx, table_idx AS place, source_page, body_rows
    FROM blocks JOIN (${usable_grids}) USING (doc, page_block)
    WHERE engine IN ('lattice', 'stream')
    UNION ALL
    SELECT manifest_pos, block_pos, doc, page_no::VARCHAR, 'text', 0, page_no, page_no::VARCHAR, count(*)::INT
    FROM (${block_pages}) JOIN (${text_fallback_grids}) USING (doc, page_no)
    GROUP BY ALL
)
SELECT offered.*, block_name,
    (row_number() OVER (PARTITION BY manifest_pos, block_pos, engine ORDER BY place))::INT AS table_no,
    year, pillar, category, notes, coalesce(table_name, '') AS table_name
FROM offered JOIN blocks USING (manifest_pos, block_pos) JOIN manifest USING (manifest_pos)
QUALIFY rank() OVER (
    PARTITION BY manifest_pos, block_pos ORDER BY list_position(['lattice', 'stream', 'text'], engine)
) = 1
