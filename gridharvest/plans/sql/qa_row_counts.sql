SELECT year, category, count(*) AS n_rows FROM (${extract_kpi_dataset}) GROUP BY ALL
