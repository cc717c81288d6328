-- Each distinct cell, cleaned, with its first numeral and what is read from it.
WITH found AS (
    SELECT *, regexp_extract(text, '[-+]?[0-9][0-9 .,]*') AS numeral, replace(numeral, ' ', '') AS digits
    FROM (
        SELECT DISTINCT doc, page_block, engine, table_idx, row_idx, col_idx, source_page, (text).${cleaned} AS text
        FROM raw_cells
    )
), split AS (
    SELECT *,
        try_cast(CASE
            WHEN regexp_matches(digits, '\..*,[0-9]*\z') THEN replace(replace(digits, '.', ''), ',', '.')
            WHEN regexp_matches(digits, ',[0-9]{1,2}\z') THEN replace(digits, ',', '.')
            ELSE replace(digits, ',', '')
        END AS DOUBLE) AS value_num,
        CASE WHEN numeral <> '' THEN nullif(trim(replace(text, numeral, ''), ' ,;'), '') END AS rest
    FROM found
)
SELECT * EXCLUDE (rest, digits),
    CASE WHEN rest NOT IN ('market-based', 'location-based') THEN rest END AS unit,
    CASE WHEN numeral = '' THEN text WHEN rest IN ('market-based', 'location-based') THEN rest END AS note,
    regexp_full_match(replace(text, ' ', ''), '[-+]?[0-9]*[.,]?[0-9]+') AS number_like,
    regexp_full_match(text, '[-+]?[0-9][0-9 .,]*') AS numeric_looking
FROM split
