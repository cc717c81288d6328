WITH reports AS (${unlisted_reports})
SELECT report AS doc, 'OVERVIEW_MISSING' AS code, '' AS table_name, 0::BIGINT AS overview_page
FROM reports
WHERE NOT has_overview
UNION ALL
SELECT report, 'KEYWORD_WITHOUT_REFERENCE', table_name, page_no
FROM (${match_topic_keywords}) ANTI JOIN (${find_page_references}) USING (doc, page_no)
JOIN reports ON has_overview AND overview_doc = doc
UNION ALL
SELECT pdf_path, 'PAGES_UNKNOWN', table_name, 0 FROM (${extend_manifest}) WHERE origin = 'derived' AND pages = '?'
