WITH stated AS (
    SELECT issuer_id, year::INT AS report_year, kpi, unit, value_year, min(value_num) AS figure
    FROM (${dated_kpi_values}) JOIN report_files USING (doc)
    WHERE kind = 'report' AND regexp_full_match(year, '[0-9]{4}')
    GROUP BY ALL
    HAVING min(value_num) = max(value_num)
)
SELECT issuer_id, kpi, unit, value_year, a.figure AS first_value, b.figure AS restated_value,
    100 * (b.figure - a.figure) / nullif(abs(a.figure), 0) AS change_pct
FROM stated a JOIN stated b USING (issuer_id, kpi, unit, value_year)
WHERE a.report_year = value_year AND b.report_year = value_year + 1 AND a.figure <> b.figure
