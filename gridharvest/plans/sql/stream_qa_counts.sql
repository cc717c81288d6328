SELECT coalesce(year, '') AS year, coalesce(category, '') AS category,
    count(DISTINCT row_id) AS n_rows, max(published_at) AS last_published_at
FROM published_kpis
GROUP BY 1, 2
