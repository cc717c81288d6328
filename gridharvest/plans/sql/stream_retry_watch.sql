SELECT a.attempt_id, a.doc, a.page_block,
    r.attempt_id AS retry_id, r.status AS retry_status, r.started_at AS retry_started_at
FROM engine_attempts a
LEFT JOIN engine_attempts r ON r.engine = 'stream' AND r.doc = a.doc AND r.page_block = a.page_block
    AND r.started_at BETWEEN a.started_at AND a.started_at + INTERVAL 600 SECOND
WHERE a.engine = 'lattice' AND a.status IN ('error', 'empty')
QUALIFY row_number() OVER (PARTITION BY a.attempt_id ORDER BY r.started_at, r.attempt_id) = 1
