-- The landed positions as snapshot rows.
SELECT * EXCLUDE (run_at) FROM {{enriched_positions}}
