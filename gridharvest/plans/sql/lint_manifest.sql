WITH named AS (${expand_page_specs}), filled AS (
    SELECT manifest_pos, coalesce(COLUMNS(* EXCLUDE manifest_pos), '') AS "\0" FROM manifest
)
SELECT manifest_pos, 'BAD_YEAR' AS problem FROM filled WHERE NOT regexp_full_match(year, '[0-9]{4}')
UNION SELECT manifest_pos, 'UNKNOWN_TOPIC' FROM filled ANTI JOIN topic_spec USING (table_name)
UNION SELECT manifest_pos, 'MISSING_DOC' FROM filled ANTI JOIN report_files ON doc = pdf_path
UNION SELECT manifest_pos, 'NO_PAGES' FROM filled ANTI JOIN named USING (manifest_pos)
UNION SELECT manifest_pos, 'IGNORED_CHUNK' FROM (${page_chunks}) WHERE ends IS NULL AND chunk NOT IN ('', '?')
UNION SELECT manifest_pos, 'PAGE_OUT_OF_RANGE'
    FROM named JOIN (SELECT doc, max(page_no) AS last_page FROM page_text GROUP BY doc) ON doc = pdf_path
    WHERE page_no = 0 OR page_no > last_page
UNION SELECT manifest_pos, 'REPEATED_ROW'
    FROM filled
    QUALIFY row_number() OVER (
        PARTITION BY year, pdf_path, pages, table_name, pillar, category, notes ORDER BY manifest_pos
    ) > 1
