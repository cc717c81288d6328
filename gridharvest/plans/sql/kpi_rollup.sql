SELECT (4 - bit_count(grouping(year, pillar, category, table_name)))::INT AS depth, year, pillar, category, table_name,
    count(*) AS n_facts, count(value_num) AS numeric_facts,
    count(DISTINCT issuer_id) AS n_issuers, count(DISTINCT kpi) AS n_kpis
FROM (${upsert_kpi_facts})
GROUP BY ROLLUP (year, pillar, category, table_name)
HAVING n_facts > 0
