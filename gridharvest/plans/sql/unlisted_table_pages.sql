SELECT doc, page_no, n_grids, coalesce(topics, []) AS topics
FROM (SELECT doc, page_no, count(*) AS n_grids FROM (${usable_grids}) WHERE page_no IS NOT NULL GROUP BY ALL)
ANTI JOIN (SELECT pdf_path AS doc, page_no FROM (${expand_page_specs})) USING (doc, page_no)
LEFT JOIN (
    SELECT doc, page_no, list_sort(list(table_name)) AS topics FROM (${match_topic_keywords}) GROUP BY ALL
) USING (doc, page_no)
