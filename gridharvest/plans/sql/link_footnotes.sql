WITH marks AS (
    SELECT DISTINCT doc, page_block, engine, table_idx, row_idx, col_idx, source_page,
        unnest(regexp_extract_all(text, '[¹²³⁴⁵⁶⁷⁸⁹⁰†‡]|\(([A-Za-z]|[ivxIVX]+)\)')) AS mark
    FROM raw_cells
), lines AS (
    SELECT doc AS line_doc, page_no, line_no, (line).${trimmed} AS line FROM (${page_lines})
)
SELECT doc, page_block, engine, table_idx, row_idx, col_idx, mark,
    arg_min((line[length(mark) + 1:]).${cleaned}, line_no) AS footnote
FROM marks LEFT JOIN lines
    ON doc = line_doc AND source_page = page_no::VARCHAR
    AND starts_with(line, mark) AND regexp_matches(line[length(mark) + 1], ${white_space})
GROUP BY ALL
