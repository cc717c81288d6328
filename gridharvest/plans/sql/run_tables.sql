-- The tables that the extended manifest takes.
WITH extended AS (${extend_manifest})
FROM (WITH manifest AS (FROM extended) FROM (${chosen_tables}))
