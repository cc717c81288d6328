WITH extended AS (${extend_manifest}), per_row AS (
    SELECT manifest_pos, pdf_path AS doc, table_name, n_rows, n_numbers,
        manifest_pos IN (WITH manifest AS (FROM extended) SELECT manifest_pos FROM (${split_page_blocks})) AS has_block
    FROM extended LEFT JOIN (
        SELECT manifest_pos, count(*) AS n_rows, count(value_num) AS n_numbers
        FROM (${extract_kpi_dataset}) GROUP BY ALL
    ) USING (manifest_pos)
)
SELECT doc, table_name, issuer_id, count(manifest_pos) AS manifest_rows,
    coalesce(sum(n_rows), 0)::BIGINT AS kpi_rows, coalesce(sum(n_numbers), 0)::BIGINT AS numeric_rows,
    CASE
        WHEN manifest_rows = 0 THEN 'NOT_LISTED'
        WHEN NOT bool_or(has_block) THEN 'PAGES_UNKNOWN'
        WHEN kpi_rows = 0 THEN 'NO_ROWS'
        ELSE 'EXTRACTED'
    END AS status
FROM report_files CROSS JOIN topic_spec LEFT JOIN per_row USING (doc, table_name)
WHERE kind = 'report'
GROUP BY doc, table_name, issuer_id
