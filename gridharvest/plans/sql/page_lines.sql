-- The raw lines of each distinct page.
SELECT doc, page_no, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM (
    SELECT DISTINCT doc, page_no, regexp_split_to_array(text, '[\n-\r\x1c-\x1e\x85\x{2028}\x{2029}]') AS lines
    FROM page_text
)
