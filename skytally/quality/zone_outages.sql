-- The stretches of consecutive runs without a good response.
WITH numbered AS (
    SELECT *, lead(run_at) OVER (PARTITION BY zonename ORDER BY run_at) AS next_run,
           row_number() OVER (PARTITION BY zonename ORDER BY run_at)
           - row_number() OVER (PARTITION BY zonename, good_count = 0 ORDER BY run_at) AS stretch
    FROM {{zone_ingest_status}}
)
SELECT zonename, min(run_at) AS first_run, max(run_at) AS last_run, count(*) AS run_count,
       sum(bad_count)::BIGINT AS bad_count, last(next_run ORDER BY run_at) AS recovered_at
FROM numbered
WHERE good_count = 0
GROUP BY zonename, stretch
