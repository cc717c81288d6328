SELECT manifest_pos, (row_number() OVER (PARTITION BY manifest_pos ORDER BY place))::INT AS block_pos, doc, page_block,
    coalesce(nullif(trim(regexp_replace(page_block, '[^0-9A-Za-z]+', '_', 'g'), '_'), ''), 'pages') AS block_name
FROM (
    SELECT *, (piece).${trimmed} AS page_block
    FROM (
        SELECT manifest_pos, pdf_path AS doc,
            generate_subscripts(string_split(pages, ';'), 1) AS place, unnest(string_split(pages, ';')) AS piece
        FROM manifest
        WHERE pdf_path IN (SELECT doc FROM report_files) AND (pages).${trimmed} <> '?'
    )
)
WHERE page_block <> ''
