WITH RECURSIVE family AS (
    SELECT doc, landed_at, doc AS original_doc, 0 AS depth
    FROM report_files f
    WHERE NOT EXISTS (FROM report_files p WHERE p.doc = f.amends_doc)
    UNION ALL
    SELECT f.doc, f.landed_at, original_doc, depth + 1 FROM report_files f JOIN family ON f.amends_doc = family.doc
)
SELECT doc, original_doc, depth, newest_doc
FROM report_files LEFT JOIN (
    SELECT *, first_value(doc) OVER (PARTITION BY original_doc ORDER BY depth DESC, landed_at DESC, doc) AS newest_doc
    FROM family
) USING (doc)
