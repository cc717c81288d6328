-- Numeric facts with the outcome of looking up their units.
SELECT * EXCLUDE (found),
    CASE len(found) WHEN 0 THEN 'unknown' WHEN 1 THEN 'converted' ELSE 'ambiguous' END AS status,
    CASE WHEN len(found) = 1 THEN found[1].base_unit END AS base_unit,
    CASE WHEN len(found) = 1 THEN value_num * found[1].factor END AS base_value
FROM (
    SELECT *, array(SELECT u FROM unit_factors u WHERE list_contains(string_split(f.unit, '; '), u.unit)) AS found
    FROM (${upsert_kpi_facts}) f
    WHERE value_num IS NOT NULL
)
