-- Each distinct published row, typed and with its status.
WITH filled AS (
    SELECT DISTINCT row_id, issuer_id, published_at,
        coalesce(COLUMNS(['year', 'pillar', 'category', 'table_name', 'kpi', 'unit', 'scope_boundary', 'value']), '')
            AS "\0"
    FROM published_kpis
), typed AS (
    SELECT * REPLACE (CASE WHEN regexp_full_match(year, '[0-9]{4}') THEN year::INT END AS year),
        CASE WHEN regexp_full_match(value, '[-+]?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?')
            AND isfinite(try_cast(value AS DOUBLE))
            THEN try_cast(value AS DOUBLE)
        END AS value_num
    FROM filled
)
SELECT *, CASE WHEN value_num IS NULL THEN value END AS value_text,
    CASE WHEN year IS NULL THEN 'BAD_YEAR' WHEN kpi = '' THEN 'NO_KPI' ELSE 'LOADED' END AS status
FROM typed
