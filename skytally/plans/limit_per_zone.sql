-- The ten newest reports of each run and zone.
SELECT run_at, zonename,
       row_number() OVER (PARTITION BY run_at, zonename ORDER BY time DESC NULLS LAST, id)::INTEGER AS place, id, time
FROM {{zoned_positions}}
QUALIFY place <= 10
