WITH copies AS (
    SELECT doc, page_block, source_page, engine, text,
        row_number() OVER (PARTITION BY doc, page_block, source_page, engine, text) AS copy_no
    FROM (${read_cells})
    WHERE text <> '' AND engine IN ('lattice', 'stream')
)
SELECT doc, page_block, source_page,
    count(*) FILTER (engine = 'lattice') AS lattice_cells, count(*) FILTER (engine = 'stream') AS stream_cells,
    count(*) - count(DISTINCT (text, copy_no)) AS shared_cells,
    shared_cells / count(DISTINCT (text, copy_no)) AS agreement
FROM copies
GROUP BY doc, page_block, source_page
HAVING lattice_cells > 0 AND stream_cells > 0
