-- The landed positions as snapshot rows, with their run.
WITH zoned AS {{zoned_positions}}
SELECT * FROM {{enriched_rows}}
