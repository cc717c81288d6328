WITH attempts AS (
    SELECT DISTINCT attempt_id, issuer_id, doc, page_block, engine, status, duration_ms
    FROM engine_attempts JOIN report_files USING (doc)
), blocks AS (
    SELECT issuer_id, engine, doc, page_block, count(table_idx) AS n_grids
    FROM (SELECT DISTINCT issuer_id, doc, page_block, engine FROM attempts)
    LEFT JOIN (${usable_grids}) USING (doc, page_block, engine)
    GROUP BY ALL
)
SELECT *
FROM (
    SELECT issuer_id, engine, count(*) AS n_attempts, count(*) FILTER (status = 'error') AS n_errors,
        median(duration_ms::DOUBLE) AS median_ms
    FROM attempts
    GROUP BY ALL
) JOIN (
    SELECT issuer_id, engine, count(*) AS n_blocks, count(*) FILTER (n_grids > 0) AS usable_blocks,
        sum(n_grids)::BIGINT AS usable_grids
    FROM blocks
    GROUP BY ALL
) USING (issuer_id, engine)
