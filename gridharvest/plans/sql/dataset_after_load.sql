-- A first run on all that landed before the one row of the table "load" ends.
WITH files AS (FROM report_files WHERE landed_at < (FROM load)),
    texts AS (FROM page_text WHERE landed_at < (FROM load)),
    cells AS (FROM raw_cells WHERE landed_at < (FROM load)),
    edits AS (FROM manifest_edits WHERE landed_at < (FROM load)),
    edited AS (WITH manifest_edits AS (FROM edits) FROM (${apply_manifest_edits}))
FROM (
    WITH report_files AS (FROM files), page_text AS (FROM texts), raw_cells AS (FROM cells), manifest AS (FROM edited)
    FROM (${extract_kpi_dataset})
)
