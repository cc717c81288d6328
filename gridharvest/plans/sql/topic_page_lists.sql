-- Per document and topic, the matching pages and the page list made of their references.
WITH matched AS (${match_topic_keywords})
SELECT doc, table_name, count(DISTINCT page_no) AS matched_pages,
    coalesce(array_to_string(list_sort(list(DISTINCT ref_page) FILTER (ref_page IS NOT NULL)), ';'), '?') AS pages
FROM matched LEFT JOIN (${find_page_references}) USING (doc, page_no)
GROUP BY ALL
