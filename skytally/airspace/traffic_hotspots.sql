-- Dense map cells with the region that they can reach through other dense cells.
WITH RECURSIVE dense AS (
    SELECT floor(latitude)::INTEGER AS lat, floor(if(longitude = 180, -180, longitude))::INTEGER AS lon, count(*) AS n
    FROM {{located_positions}}
    WHERE on_ground = 0
    GROUP BY 1, 2
    QUALIFY count(*) * count(*) OVER () >= 3 * sum(count(*)) OVER ()
),
touching AS (
    SELECT a.lat AS from_lat, a.lon AS from_lon, b.*
    FROM dense a JOIN dense b ON abs(a.lat - b.lat) <= 1 AND abs(a.lon - b.lon) IN (0, 1, 359)
),
reach(cell_lat, cell_lon, position_count, lat, lon, n) AS (
    SELECT lat, lon, n, lat, lon, n FROM dense
    UNION
    SELECT cell_lat, cell_lon, position_count, t.lat, t.lon, t.n
    FROM reach r JOIN touching t ON from_lat = r.lat AND from_lon = r.lon
)
SELECT cell_lat, cell_lon, position_count, min([lat, lon])[1] AS hotspot_lat, min([lat, lon])[2] AS hotspot_lon,
       count(*) AS hotspot_cells, sum(n)::BIGINT AS hotspot_positions
FROM reach
GROUP BY ALL
