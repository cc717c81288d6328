WITH datasets AS (
    SELECT 1 AS load_no, * FROM (WITH load AS (SELECT TIMESTAMP '2025-03-24' AS ends) FROM (${dataset_after_load}))
    UNION ALL
    SELECT 2, * FROM (WITH load AS (SELECT TIMESTAMP '2025-03-25' AS ends) FROM (${dataset_after_load}))
    UNION ALL
    SELECT 3, * FROM (WITH load AS (SELECT TIMESTAMP 'infinity' AS ends) FROM (${dataset_after_load}))
), signed AS (
    SELECT *, 1 AS copies FROM datasets
    UNION ALL
    SELECT * REPLACE (load_no + 1 AS load_no), -1 FROM datasets WHERE load_no < 3
)
SELECT * EXCLUDE (manifest_pos, block_pos, table_no, row_no, col_no, copies), sum(copies)::BIGINT AS delta
FROM signed
GROUP BY ALL
HAVING delta <> 0
