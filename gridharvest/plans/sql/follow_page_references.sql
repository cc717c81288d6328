WITH RECURSIVE existing AS (
    SELECT DISTINCT doc, page_no FROM page_text
), links AS (
    SELECT r.* FROM (${find_page_references}) r JOIN existing e ON e.doc = r.doc AND e.page_no = r.ref_page
), reached (doc, page_no, hops, start_page) USING KEY (doc, page_no) AS (
    SELECT e.doc, e.page_no, 0, e.page_no
    FROM existing e SEMI JOIN (${expand_page_specs}) m ON m.pdf_path = e.doc AND m.page_no = e.page_no
    UNION ALL
    SELECT l.doc, l.ref_page::BIGINT, min(r.hops) + 1, min(r.start_page)
    FROM reached r
    JOIN links l ON l.doc = r.doc AND l.page_no = r.page_no
    ANTI JOIN recurring.reached seen ON seen.doc = l.doc AND seen.page_no = l.ref_page
    GROUP BY l.doc, l.ref_page
)
SELECT * FROM reached
