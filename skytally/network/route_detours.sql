-- The distance via the aircraft relative to the direct distance, per route.
WITH flying AS (
    SELECT row_number() OVER () AS row_no, * FROM {{routed_positions}}
    WHERE on_ground = 0 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND direct_km >= 1
),
legs AS (
    SELECT * REPLACE (latitude AS lat1, longitude AS lon1) FROM flying
    UNION ALL
    SELECT * REPLACE (latitude AS lat2, longitude AS lon2) FROM flying
)
SELECT origin, destination, direct_km, count(*) AS position_count, avg(ratio) AS mean_ratio, max(ratio) AS max_ratio
FROM (SELECT row_no, origin, destination, direct_km, sum({{great_circle_km}} / direct_km) AS ratio
      FROM legs GROUP BY ALL)
GROUP BY ALL
