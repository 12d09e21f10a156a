-- The crossings between zones.
WITH seen AS (
    SELECT DISTINCT flightid, time, zonename, dense_rank() OVER (PARTITION BY flightid ORDER BY time) AS step
    FROM {{typed_snapshots}}
    WHERE time IS NOT NULL
)
SELECT a.zonename AS from_zone, b.zonename AS to_zone, count(*) AS crossing_count,
       count(DISTINCT a.flightid) AS flight_count, avg(epoch(b.time) - epoch(a.time)) AS mean_gap_seconds
FROM seen a
JOIN seen b ON b.flightid = a.flightid AND b.step = a.step + 1
ANTI JOIN seen c ON c.flightid = a.flightid AND c.step = a.step AND c.zonename = b.zonename
GROUP BY ALL
