WITH body AS (
    SELECT * FROM (${placed_cells}) WHERE row_no >= header_rows
), paired AS (
    SELECT v.*, k.text AS name, (k.text).${label_parts} AS name_parts, (v.label).${label_parts} AS label_parts
    FROM body v JOIN body k ON k.grid = v.grid AND k.row_no = v.row_no AND k.col_no = k.kpi_col
    WHERE v.col_no <> v.kpi_col OR v.n_cols = 1
), scoped AS (
    SELECT *,
        coalesce(nullif(trim(label_parts.base), ''), label) AS label_base,
        lower(concat_ws(' ', label_base, note)) AS hints,
        CASE
            WHEN hints LIKE '%market%' AND hints LIKE '%based%' THEN 'market-based'
            WHEN hints LIKE '%location%' AND hints LIKE '%based%' THEN 'location-based'
            ELSE label_base
        END AS scope_boundary,
        list_transform([name_parts.unit, label_parts.unit, unit], lambda part: (part).${cleaned}) AS units
    FROM paired
)
SELECT doc, page_block, engine, table_idx, row_no, col_no,
    coalesce(nullif(trim(name_parts.base), ''), name) AS kpi,
    coalesce(
        array_to_string(list_filter(units, lambda part, i: part <> '' AND list_position(units, part) = i), '; '), ''
    ) AS unit,
    value_num,
    CASE WHEN value_num IS NULL THEN text END AS value_text,
    scope_boundary,
    nullif(note, scope_boundary) AS cell_note
FROM scoped
