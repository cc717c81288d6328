SELECT manifest_pos, year, pdf_path, pages, table_name, pillar, category, notes, NULL::BIGINT AS edit_id
FROM manifest ANTI JOIN manifest_edits USING (manifest_pos)
UNION ALL
SELECT manifest_pos, year, pdf_path, pages, table_name, pillar, category, notes, edit_id
FROM manifest_edits
QUALIFY row_number() OVER (PARTITION BY manifest_pos ORDER BY edited_at DESC, edit_id DESC) = 1
    AND edit_kind <> 'delete'
