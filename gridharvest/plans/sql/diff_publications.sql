WITH aged AS (
    SELECT *, dense_rank() OVER (PARTITION BY issuer_id, year ORDER BY published_at DESC) AS age
    FROM (${typed_rows})
    WHERE status = 'LOADED'
), figures AS (
    FROM aged
    QUALIFY max(age) OVER (PARTITION BY issuer_id, year) > 1
        AND row_id = max(row_id) OVER (PARTITION BY issuer_id, table_name, kpi, unit, scope_boundary, year, age)
)
SELECT issuer_id, table_name, kpi, unit, scope_boundary, year,
    CASE WHEN o.row_id IS NULL THEN 'added' WHEN n.row_id IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    o.value_num AS old_num, o.value_text AS old_text, n.value_num AS new_num, n.value_text AS new_text
FROM (FROM figures WHERE age = 2) o
FULL JOIN (FROM figures WHERE age = 1) n USING (issuer_id, table_name, kpi, unit, scope_boundary, year)
WHERE old_num IS DISTINCT FROM new_num OR old_text IS DISTINCT FROM new_text
