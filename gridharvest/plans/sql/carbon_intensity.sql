WITH latest AS (
    FROM (${converted_facts})
    WHERE status = 'converted' AND scope_boundary = 'Group'
    QUALIFY row_number() OVER (PARTITION BY issuer_id, year, kpi, base_unit ORDER BY published_at DESC, row_id DESC) = 1
), paired AS (
    SELECT issuer_id, year, coalesce(sector, 'unknown') AS sector, r.base_value AS releases, t.base_value AS turnover
    FROM (FROM latest WHERE kpi = 'Direct carbon releases' AND base_unit = 'tCO2e') r
    JOIN (FROM latest WHERE kpi = 'Net turnover' AND base_unit = 'EUR m') t USING (issuer_id, year)
    LEFT JOIN issuers USING (issuer_id)
    WHERE releases >= 0 AND turnover > 0
)
SELECT *, releases / turnover AS intensity, sum(releases) OVER w / sum(turnover) OVER w AS sector_intensity
FROM paired
WINDOW w AS (PARTITION BY sector, year)
