SELECT doc, count(*) AS n_rows, count(value_num) AS numeric_rows,
    count(DISTINCT (manifest_pos, block_pos, table_no)) AS n_tables, count(DISTINCT kpi) AS n_kpis
FROM (${extract_kpi_dataset})
GROUP BY doc
