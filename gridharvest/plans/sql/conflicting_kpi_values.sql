SELECT doc, year, table_name, kpi, unit, scope_boundary, count(*) AS n_rows, count(DISTINCT value_num) AS n_values,
    min(value_num) AS min_value, max(value_num) AS max_value, list_sort(list(DISTINCT source_page)) AS source_pages
FROM (${extract_kpi_dataset})
WHERE value_num IS NOT NULL
GROUP BY ALL
HAVING n_values > 1
