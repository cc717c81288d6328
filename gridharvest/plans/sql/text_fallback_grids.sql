WITH lines AS (
    SELECT doc, page_no, line, (row_number() OVER (PARTITION BY doc, page_no ORDER BY line_no) - 1)::INT AS row_no
    FROM (SELECT doc, page_no, line_no, (line).${cleaned} AS line FROM (${page_lines}))
    WHERE line <> ''
), labels AS (
    SELECT doc, page_no, string_agg(line, ' ' ORDER BY first_row) AS label
    FROM (SELECT doc, page_no, line, min(row_no) AS first_row FROM lines WHERE row_no < 5 GROUP BY ALL)
    GROUP BY ALL
)
SELECT doc, page_no, row_no, label, line FROM lines JOIN labels USING (doc, page_no) WHERE row_no >= 5
