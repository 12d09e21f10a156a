-- Traffic per zone and day with its subtotals.
SELECT CASE grouping(zonename, month, day)
           WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'zone' ELSE 'all' END AS level,
       zonename, month, day, count(*) AS row_count, count(*) FILTER (on_ground = 0) AS airborne_count,
       count(DISTINCT flightid) AS flight_count, avg(nullif(distance, 0)) AS avg_distance
FROM (SELECT *, strftime(time, '%Y-%m') AS month, time::DATE AS day FROM {{cleaned_snapshots}} WHERE time IS NOT NULL)
GROUP BY ROLLUP (zonename, month, day)
