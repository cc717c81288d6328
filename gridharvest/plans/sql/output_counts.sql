-- Per year and category, the records in each output of one run.
SELECT year, category, count(*) FILTER (output = 'manifest') AS manifest_rows,
    count(*) FILTER (output = 'raw') AS raw_rows, count(*) FILTER (output = 'csv') AS csv_rows,
    count(*) FILTER (output = 'csv') AS summary_rows
FROM (
    SELECT year, category, 'manifest' AS output FROM (${extend_manifest}) WHERE origin <> 'placeholder'
    UNION ALL
    SELECT year, category, 'raw' FROM (${export_raw_tables})
    UNION ALL
    SELECT year, category, 'csv' FROM (${extract_kpi_dataset})
)
GROUP BY year, category
