-- Each run's flights compared with the run before.
WITH seen AS (
    SELECT *, min(run_at) OVER (PARTITION BY id) AS first_run, dense_rank() OVER (ORDER BY run_at) AS run_no
    FROM (SELECT DISTINCT id, run_at FROM positions)
)
SELECT a.run_at, count(*) AS flight_count, count(*) FILTER (a.first_run = a.run_at) AS new_count,
       count(b.id) AS continued_count, count(*) FILTER (a.first_run < a.run_at AND b.id IS NULL) AS returned_count,
       coalesce(lag(count(*)) OVER (ORDER BY a.run_at) - count(b.id), 0) AS gone_count
FROM seen a
LEFT JOIN seen b ON b.id = a.id AND b.run_no = a.run_no - 1
GROUP BY a.run_at
