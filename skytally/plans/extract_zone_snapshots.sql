-- The good responses as snapshot rows of the zone they were fetched for.
WITH zoned AS (SELECT * FROM {{parsed_payloads}} WHERE good)
SELECT * EXCLUDE (run_at) FROM {{enriched_rows}}
