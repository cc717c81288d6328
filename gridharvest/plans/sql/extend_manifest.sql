SELECT manifest_pos,
    coalesce(COLUMNS(['year', 'pdf_path', 'pages', 'table_name', 'pillar', 'category', 'notes']), '') AS "\0",
    'listed' AS origin
FROM manifest
UNION ALL
SELECT (SELECT coalesce(max(manifest_pos), 0) FROM manifest) + row_number() OVER (ORDER BY report, t.table_name),
    '2023', report, coalesce(l.pages, '?'), t.table_name, pillar, category, coalesce(notes, ''),
    CASE WHEN has_overview THEN 'derived' ELSE 'placeholder' END
FROM (${unlisted_reports}) CROSS JOIN topic_spec t
LEFT JOIN (${topic_page_lists}) l ON has_overview AND l.doc = overview_doc AND l.table_name = t.table_name
