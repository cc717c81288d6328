WITH named AS (
    SELECT * FROM (${expand_page_specs})
    JOIN (SELECT manifest_pos, coalesce(table_name, '') AS topic FROM manifest) USING (manifest_pos)
)
SELECT a.manifest_pos AS first_pos, b.manifest_pos AS second_pos, pdf_path,
    count(*) AS shared_pages, min(page_no) AS first_shared_page, a.topic = b.topic AS same_topic
FROM named a JOIN named b USING (pdf_path, page_no)
WHERE a.manifest_pos < b.manifest_pos AND pdf_path <> ''
GROUP BY ALL
