SELECT doc, page_no, table_name, list_sort(list(DISTINCT keyword)) AS keywords
FROM page_text JOIN (SELECT table_name, unnest(keywords) AS keyword FROM topic_spec)
    ON keyword <> '' AND contains(lower(text), keyword)
GROUP BY ALL
