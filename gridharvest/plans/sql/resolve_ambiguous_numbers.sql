WITH numerals AS (
    SELECT *, rtrim(numeral, ' ,.') AS bare FROM (${read_cells})
), votes AS (
    SELECT doc,
        count(*) FILTER (regexp_matches(bare, ',[0-9]{1,2}\z')) AS commas,
        count(*) FILTER (regexp_matches(bare, '\.[0-9]{1,2}\z')) AS points,
        CASE WHEN commas > points THEN ',' WHEN points > commas THEN '.' END AS decimal_mark
    FROM numerals
    GROUP BY doc
)
SELECT doc, page_block, engine, table_idx, row_idx, col_idx, decimal_mark, value_num AS default_value,
    CASE decimal_mark
        WHEN ',' THEN replace(replace(bare, '.', ''), ',', '.')::DOUBLE
        WHEN '.' THEN replace(bare, ',', '')::DOUBLE
        ELSE value_num
    END AS resolved_value
FROM numerals JOIN votes USING (doc)
WHERE regexp_full_match(bare, '[-+]?[1-9][0-9]{0,2}[.,][0-9]{3}')
