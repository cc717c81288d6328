SELECT doc, page_block, coalesce(engine, 'text') AS engine, coalesce(n_grids, 0) AS n_grids,
    coalesce(body_rows, 0)::BIGINT AS body_rows
FROM (SELECT DISTINCT doc, page_block FROM raw_cells)
LEFT JOIN (
    SELECT doc, page_block, engine, count(*) AS n_grids, sum(body_rows) AS body_rows
    FROM (${usable_grids})
    WHERE engine IN ('lattice', 'stream')
    GROUP BY doc, page_block, engine
    QUALIFY row_number() OVER (PARTITION BY doc, page_block ORDER BY engine = 'stream') = 1
) USING (doc, page_block)
