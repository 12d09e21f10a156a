-- The nearest airport within 50 km of each grounded position; half a degree of latitude is more than that.
WITH stands AS (SELECT DISTINCT id, latitude, longitude FROM {{located_positions}} WHERE on_ground = 1),
nearest AS (
    SELECT lat1 AS latitude, lon1 AS longitude, iata, {{great_circle_km}} AS distance_km
    FROM (SELECT DISTINCT latitude AS lat1, longitude AS lon1 FROM stands)
    JOIN airports a(iata, lat2, lon2) ON lat2 BETWEEN lat1 - 0.5 AND lat1 + 0.5
    WHERE lat2 BETWEEN -90 AND 90 AND lon2 BETWEEN -180 AND 180 AND distance_km <= 50
    QUALIFY row_number() OVER (PARTITION BY lat1, lon1 ORDER BY distance_km, iata) = 1
)
SELECT * FROM stands LEFT JOIN nearest USING (latitude, longitude)
