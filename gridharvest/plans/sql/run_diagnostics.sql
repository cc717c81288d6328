WITH extended AS (${extend_manifest}), blocks AS (
    WITH manifest AS (FROM extended)
    SELECT *
    FROM (${split_page_blocks})
    LEFT JOIN (SELECT DISTINCT manifest_pos, block_pos, engine AS taken FROM (${chosen_tables}))
        USING (manifest_pos, block_pos)
), failed AS (
    SELECT doc, page_block, engine
    FROM engine_attempts
    QUALIFY row_number() OVER (PARTITION BY doc, page_block, engine ORDER BY started_at DESC, attempt_id DESC) = 1
        AND status = 'error'
), fallen AS (
    SELECT *, 'RETRY_STREAM' AS code, 'lattice' AS engine FROM blocks WHERE taken IS DISTINCT FROM 'lattice'
    UNION ALL SELECT *, 'TEXT_FALLBACK', 'stream' FROM blocks WHERE coalesce(taken, 'text') = 'text'
    UNION ALL SELECT *, 'NO_TABLES', NULL FROM blocks WHERE taken IS NULL
)
SELECT manifest_pos, block_pos, code, doc, page_block FROM fallen
UNION ALL
SELECT manifest_pos, block_pos, upper(engine) || '_ERROR', doc, page_block
FROM fallen JOIN failed USING (doc, page_block, engine)
UNION ALL
SELECT manifest_pos, 0, CASE WHEN doc IS NULL THEN 'MISSING_DOC' ELSE 'PAGES_TODO' END, pdf_path, ''
FROM extended LEFT JOIN report_files ON doc = pdf_path
WHERE doc IS NULL OR (pages).${trimmed} IN ('', '?')
