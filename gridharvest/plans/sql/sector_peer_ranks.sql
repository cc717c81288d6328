WITH kept AS (
    SELECT issuer_id, year, table_name, kpi, base_unit, coalesce(sector, 'unknown') AS sector, base_value
    FROM (${converted_facts}) LEFT JOIN issuers USING (issuer_id)
    WHERE status = 'converted' AND scope_boundary = 'Group'
    QUALIFY row_number() OVER (
        PARTITION BY issuer_id, year, table_name, kpi, base_unit ORDER BY published_at DESC, row_id DESC
    ) = 1
)
SELECT *, count(*) OVER peers AS n_peers, rank() OVER (peers ORDER BY base_value DESC) AS peer_rank,
    median(base_value) OVER peers AS peer_median
FROM kept
WINDOW peers AS (PARTITION BY sector, year, table_name, kpi, base_unit)
