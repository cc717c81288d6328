WITH needed AS (
    SELECT manifest_pos, block_pos, IF(code = 'RETRY_STREAM', 'lattice', 'stream') AS engine, doc, page_block
    FROM (${run_diagnostics})
    WHERE code IN ('RETRY_STREAM', 'TEXT_FALLBACK')
), latest AS (
    SELECT doc, page_block, engine, status, error_text, count(DISTINCT attempt_id) OVER calls AS n_attempts
    FROM engine_attempts
    WINDOW calls AS (PARTITION BY doc, page_block, engine)
    QUALIFY row_number() OVER (calls ORDER BY started_at DESC, attempt_id DESC) = 1
)
SELECT needed.*, coalesce(n_attempts, 0) AS n_attempts,
    CASE WHEN status = 'error' THEN 'CRASHED' WHEN has_cells THEN 'NO_BODY'
        WHEN status IS NULL THEN 'NOT_TRIED' ELSE 'NOTHING_FOUND' END AS cause,
    IF(status = 'error', error_text, NULL) AS error_text, rescued_by
FROM needed
LEFT JOIN latest USING (doc, page_block, engine)
LEFT JOIN (SELECT DISTINCT doc, page_block, engine, true AS has_cells FROM raw_cells) USING (doc, page_block, engine)
LEFT JOIN (SELECT DISTINCT manifest_pos, block_pos, engine AS rescued_by FROM (${run_tables}))
    USING (manifest_pos, block_pos)
