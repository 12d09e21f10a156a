-- Each flight's distinct points with the time and distance from the one before.
SELECT id, time, lat2 AS latitude, lon2 AS longitude, gap_seconds, {{great_circle_km}} AS km
FROM (
    SELECT *, time - lag(time) OVER w AS gap_seconds, lag(lat2) OVER w AS lat1, lag(lon2) OVER w AS lon1
    FROM (SELECT DISTINCT id, time, latitude AS lat2, longitude AS lon2 FROM {{located_positions}})
    WHERE time IS NOT NULL
    WINDOW w AS (PARTITION BY id ORDER BY time, lat2, lon2)
)
