-- The versions of each flight's details.
WITH marked AS (
    SELECT *, row_number() OVER w = 1 OR depart IS DISTINCT FROM lag(depart) OVER w
              OR arrival IS DISTINCT FROM lag(arrival) OVER w OR model IS DISTINCT FROM lag(model) OVER w AS starts
    FROM {{last_fetches}}
    WINDOW w AS (PARTITION BY id ORDER BY run_at)
),
numbered AS (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY id ORDER BY run_at)::INTEGER AS version FROM marked)
SELECT id, version, make_timestamp(min(depart) * 1000000) AS depart, make_timestamp(min(arrival) * 1000000) AS arrival,
       min(model) AS model, min(run_at) AS valid_from,
       lead(min(run_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to, count(*) AS run_count
FROM numbered
GROUP BY id, version
