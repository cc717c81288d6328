SELECT doc, count(*) AS n_cells,
    count(*) FILTER (kind = 'empty') AS empty_cells,
    count(*) FILTER (kind = 'no value') AS no_value_cells,
    count(*) FILTER (kind = 'text') AS text_cells,
    count(*) FILTER (kind = 'parsed') AS parsed_cells,
    count(*) FILTER (kind = 'unreadable') AS unreadable_cells,
    count(*) FILTER (number_like) AS number_like_cells,
    count(*) FILTER (numeric_looking) AS numeric_looking_cells
FROM (
    SELECT *, CASE
        WHEN text = '' THEN 'empty'
        WHEN lower(text) IN ('n/a', 'na', '-', '–') THEN 'no value'
        WHEN NOT regexp_matches(text, '[0-9]') THEN 'text'
        WHEN value_num IS NOT NULL THEN 'parsed'
        ELSE 'unreadable'
    END AS kind
    FROM (${read_cells})
)
GROUP BY doc
