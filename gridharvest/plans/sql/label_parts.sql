-- Chained after a label: its base and trailing unit, both empty if it doesn't split.
regexp_extract('^(.+)\(([^()]+)\)\z', ['base', 'unit'])
