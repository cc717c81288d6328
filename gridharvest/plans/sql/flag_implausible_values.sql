SELECT manifest_pos, block_pos, table_no, row_no, col_no, doc, source_page, table_name, kpi, unit, value_num,
    smallest, largest, n_facts
FROM (${extract_kpi_dataset})
JOIN (
    SELECT table_name, kpi, unit, min(abs(value_num)) AS smallest, max(abs(value_num)) AS largest, count(*) AS n_facts
    FROM (${upsert_kpi_facts})
    WHERE value_num <> 0
    GROUP BY ALL
) USING (table_name, kpi, unit)
WHERE n_facts >= 10 AND value_num <> 0 AND (abs(value_num) < smallest / 10 OR abs(value_num) > largest * 10)
