-- The chunks of each manifest row's page list; the ends are null where a chunk names no page.
SELECT *,
    CASE WHEN regexp_full_match(chunk, '[0-9]+(-[0-9]+)?') THEN list_sort(string_split(chunk, '-')::BIGINT[]) END
        AS ends
FROM (
    SELECT * EXCLUDE (piece), (piece).${trimmed} AS chunk
    FROM (SELECT *, unnest(regexp_split_to_array(pages, '[;,]')) AS piece FROM manifest)
)
