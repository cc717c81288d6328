SELECT doc, page_no,
    (row_number() OVER (PARTITION BY doc, page_no ORDER BY line_no) - 1)::INT AS row_no,
    len(pieces)::INT AS n_pieces,
    list_resize(pieces, max(len(pieces)) OVER (PARTITION BY doc, page_no), '') AS cells
FROM (
    SELECT *, list_filter(
        list_transform(regexp_split_to_array(line, ${white_space} || '{2,}'), lambda piece: (piece).${cleaned}),
        lambda piece: piece <> ''
    ) AS pieces
    FROM (${page_lines})
)
WHERE len(pieces) > 0
