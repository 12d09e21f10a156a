-- The other flights within a minute and 10 km of each airborne flight; a tenth of a degree of latitude is more.
WITH reports AS (
    SELECT DISTINCT id, time, latitude, longitude FROM {{located_positions}} WHERE on_ground = 0 AND time IS NOT NULL
),
meetings AS (
    SELECT a.id, b.id AS other, {{great_circle_km}} AS km
    FROM (SELECT *, time // 60 + unnest([-1, 0, 1]) AS minute FROM reports) a(id, time, lat1, lon1)
    JOIN reports b(id, time, lat2, lon2) ON b.time // 60 = a.minute AND abs(lat1 - lat2) < 0.1
    WHERE a.id <> b.id AND abs(a.time - b.time) <= 60 AND km <= 10
)
SELECT id, count(DISTINCT other) AS flights_met, min(km) AS closest_km
FROM (SELECT DISTINCT id FROM reports) LEFT JOIN meetings USING (id)
GROUP BY id
