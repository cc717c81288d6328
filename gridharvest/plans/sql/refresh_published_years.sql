SELECT issuer_id, year, coalesce(n_old, 0) AS rows_before, coalesce(n_new, n_old) AS rows_after,
    CASE WHEN n_new IS NULL THEN 'kept' WHEN n_old IS NULL THEN 'added' ELSE 'replaced' END AS outcome
FROM (SELECT issuer_id, coalesce(year, '') AS year, count(DISTINCT row_id) AS n_old FROM published_kpis GROUP BY 1, 2)
FULL JOIN (
    SELECT issuer_id, d.year, count(*) AS n_new
    FROM (${extract_kpi_dataset}) d JOIN report_files USING (doc) GROUP BY 1, 2
) USING (issuer_id, year)
