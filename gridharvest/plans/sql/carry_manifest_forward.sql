WITH grids AS (${usable_grids}), listed AS (
    SELECT DISTINCT p.pdf_path AS doc, page_no, table_name
    FROM (${expand_page_specs}) p JOIN manifest USING (manifest_pos)
    WHERE table_name <> ''
), found AS (
    SELECT b.doc, b.page_no, table_name, similarity, a.doc AS earlier_doc, a.page_no AS earlier_page
    FROM (${match_tables_across_years})
    JOIN grids a USING (doc, page_block, engine, table_idx)
    JOIN listed USING (doc, page_no)
    JOIN grids b
        ON (b.doc, b.page_block, b.engine, b.table_idx) = (next_doc, next_page_block, next_engine, next_table_idx)
)
SELECT *
FROM found ANTI JOIN listed USING (doc, page_no, table_name)
QUALIFY row_number() OVER (
    PARTITION BY doc, page_no, table_name ORDER BY similarity DESC, earlier_doc, earlier_page
) = 1
