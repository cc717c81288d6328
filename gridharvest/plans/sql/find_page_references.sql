SELECT doc, page_no, digits::INT AS ref_page, count(*)::INT AS mentions
FROM (
    SELECT doc, page_no,
        unnest(regexp_extract_all(lower(text), '(p\.|page)' || ${white_space} || '*([0-9]{1,4})', 2)) AS digits
    FROM (SELECT DISTINCT doc, page_no, text FROM page_text)
)
GROUP BY ALL
