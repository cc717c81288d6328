WITH known AS (${apply_manifest_edits}), answers AS (
    SELECT coalesce(pdf_path, '') AS pdf_path, coalesce(table_name, '') AS table_name,
        arg_max(pages, manifest_pos) AS answer
    FROM known SEMI JOIN (WITH manifest AS (FROM known) FROM (${expand_page_specs})) USING (manifest_pos)
    GROUP BY ALL
), edited AS (
    SELECT row_number() OVER (ORDER BY manifest_pos) AS record_no,
        answer IS NOT NULL AND (pages).${trimmed} = '?' AS filled,
        year, pdf_path, IF(filled, answer, pages) AS pages, table_name, pillar, category, notes
    FROM (${extend_manifest}) LEFT JOIN answers USING (pdf_path, table_name)
    WHERE origin != 'placeholder'
), reread AS (
    SELECT record_no AS manifest_pos, IF(COLUMNS(* EXCLUDE (record_no, filled)) IN (
        -- What spreadsheets and statistics tools write for a missing value.
        'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A',
        '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ), '', COLUMNS(* EXCLUDE (record_no, filled)))
    FROM edited
), counts AS (
    WITH manifest AS (FROM reread) SELECT manifest_pos, count(*) AS kpi_rows FROM (${extract_kpi_dataset}) GROUP BY ALL
)
SELECT again.*, coalesce(filled, false) AS filled, coalesce(kpi_rows, 0) AS kpi_rows
FROM (WITH manifest AS (FROM reread) FROM (${extend_manifest})) AS again
LEFT JOIN edited ON record_no = manifest_pos
LEFT JOIN counts USING (manifest_pos)
