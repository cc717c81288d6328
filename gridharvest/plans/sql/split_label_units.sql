SELECT label, coalesce(nullif(trim(parts.base), ''), label) AS base, trim(nullif(parts.unit, '')) AS unit, n_cells
FROM (
    SELECT text AS label, (text).${label_parts} AS parts, count(*) AS n_cells
    FROM (${read_cells})
    WHERE text <> ''
    GROUP BY text
)
