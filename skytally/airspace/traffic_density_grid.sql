-- Airborne traffic per map cell.
SELECT cell_degrees, (floor(latitude / cell_degrees) * cell_degrees)::INTEGER AS cell_lat,
       (floor(longitude / cell_degrees) * cell_degrees)::INTEGER AS cell_lon,
       count(*) AS position_count, count(DISTINCT id) AS flight_count
FROM (SELECT *, unnest([1, 5, 20]) AS cell_degrees FROM {{located_positions}} WHERE on_ground = 0)
GROUP BY ALL
