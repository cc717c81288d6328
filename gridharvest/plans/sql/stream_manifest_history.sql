SELECT edit_id, manifest_pos, year, pdf_path, pages, table_name, pillar, category, notes, edited_at AS valid_from,
    lead(edited_at) OVER (PARTITION BY manifest_pos ORDER BY edited_at, edit_id) AS valid_to,
    valid_to IS NULL AS is_current
FROM (SELECT DISTINCT * FROM manifest_edits)
QUALIFY edit_kind <> 'delete'
