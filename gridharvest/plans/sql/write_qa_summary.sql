WITH dataset AS (${extract_kpi_dataset})
SELECT 'row_count_per_year_category' AS section, count(DISTINCT (year, category)) AS n_entries, count(*) AS n_rows
FROM dataset
UNION ALL
SELECT 'duplicate_year_kpi', count(DISTINCT (year, kpi, scope_boundary)), NULL
FROM (FROM dataset QUALIFY count(*) OVER (PARTITION BY year, kpi) > 1)
UNION ALL SELECT 'samples', least(count(*), 10), NULL FROM dataset
UNION ALL SELECT 'pages_processed', count(*), NULL FROM (${qa_pages_processed})
UNION ALL SELECT 'tables_extracted', count(*), coalesce(sum(body_rows), 0)::BIGINT FROM (${run_tables})
