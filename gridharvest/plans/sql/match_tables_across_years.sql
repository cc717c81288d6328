WITH label_sets AS (
    SELECT doc, page_block, engine, table_idx, issuer_id, year::INT AS report_year, list(DISTINCT lower(kpi)) AS labels
    FROM (${unpivot_grids}) JOIN report_files USING (doc)
    WHERE kind = 'report' AND regexp_full_match(year, '[0-9]{4}')
    GROUP BY ALL
)
SELECT a.doc, a.page_block, a.engine, a.table_idx,
    b.doc AS next_doc, b.page_block AS next_page_block, b.engine AS next_engine, b.table_idx AS next_table_idx,
    len(list_intersect(a.labels, b.labels)) / len(list_distinct(a.labels || b.labels)) AS similarity
FROM label_sets a JOIN label_sets b ON a.issuer_id = b.issuer_id AND a.report_year + 1 = b.report_year
WHERE similarity >= 0.6
