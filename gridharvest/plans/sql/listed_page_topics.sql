-- Each page that the manifest names, once for each known topic that it is named under.
SELECT DISTINCT pdf_path AS doc, page_no, table_name
FROM (${expand_page_specs}) JOIN (SELECT manifest_pos, table_name FROM manifest) USING (manifest_pos)
WHERE table_name IN (SELECT table_name FROM topic_spec)
