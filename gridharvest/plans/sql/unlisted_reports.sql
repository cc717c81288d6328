-- The reports of 2023 that the manifest has no row of that year for.
SELECT doc AS report, overview_doc, coalesce(overview_doc IN (SELECT doc FROM report_files), false) AS has_overview
FROM report_files f
WHERE kind = 'report' AND year = '2023' AND NOT EXISTS (FROM manifest m WHERE m.year = '2023' AND m.pdf_path = f.doc)
