WITH extended AS (${extend_manifest})
SELECT page_no, count(DISTINCT doc) AS n_docs, count(*) AS n_blocks
FROM (WITH manifest AS (FROM extended) FROM (${block_pages}))
GROUP BY page_no
