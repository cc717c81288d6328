-- Each page that each block of the work list names.
WITH blocks AS (${split_page_blocks})
SELECT DISTINCT manifest_pos, block_pos, doc, page_block, unnest(generate_series(ends[1], ends[-1])) AS page_no
FROM (WITH manifest AS (SELECT *, page_block AS pages FROM blocks) FROM (${page_chunks}))
