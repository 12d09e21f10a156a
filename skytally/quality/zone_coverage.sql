-- Positions per combination of zones.
WITH places AS (
    SELECT latitude, longitude, string_agg(DISTINCT zonename, ',' ORDER BY zonename) AS names,
           count(DISTINCT zonename) AS zones
    FROM {{zoned_positions}}
    GROUP BY ALL
)
SELECT coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS located,
       coalesce(names, '') AS zonenames, coalesce(zones, 0)::INTEGER AS zone_count,
       count(*) AS position_count, count(DISTINCT id) AS flight_count
FROM positions LEFT JOIN places USING (latitude, longitude)
GROUP BY ALL
