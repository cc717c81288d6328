WITH landed AS (
    SELECT *, row_number() OVER (PARTITION BY doc ORDER BY page_no) AS place
    FROM (SELECT DISTINCT doc, page_no, text FROM page_text WHERE page_no >= 1)
)
SELECT doc, coalesce(max(page_no), 0) AS last_page, count(page_no) AS landed_pages,
    last_page - landed_pages AS missing_pages,
    count(page_no) FILTER ((coalesce(text, '')).${trimmed} = '') AS blank_pages,
    min(place) FILTER (place < page_no) AS first_missing_page
FROM report_files LEFT JOIN landed USING (doc)
GROUP BY doc
