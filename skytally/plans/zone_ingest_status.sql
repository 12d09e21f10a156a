-- How each listed zone fared in each run.
SELECT *, CASE WHEN good_count + bad_count = 0 THEN 'empty' WHEN good_count = 0 THEN 'failed'
               WHEN bad_count = 0 THEN 'ok' ELSE 'partial' END AS status
FROM (
    SELECT run_at, zonename, count(*) FILTER (good) AS good_count, count(*) FILTER (NOT good) AS bad_count
    FROM (SELECT run_at, zonename FROM (SELECT DISTINCT run_at FROM payloads), zones)
    LEFT JOIN {{parsed_payloads}} USING (run_at, zonename)
    GROUP BY run_at, zonename
)
