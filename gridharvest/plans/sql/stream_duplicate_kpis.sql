SELECT issuer_id, published_at, coalesce(year, '') AS year, coalesce(kpi, '') AS kpi, count(DISTINCT row_id) AS n_rows,
    count(DISTINCT coalesce(scope_boundary, '')) AS n_scopes, min(row_id) AS first_row_id
FROM published_kpis
GROUP BY 1, 2, 3, 4
HAVING n_rows > 1
