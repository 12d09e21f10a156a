-- The codes that lookups cannot fully resolve.
WITH uses AS (
    SELECT *
    FROM (SELECT id, unnest([origin_airport_iata, destination_airport_iata]) AS code FROM positions)
    LEFT JOIN {{airport_lookup}} ON iata = code
)
SELECT problem, code, count(*) AS use_count, count(DISTINCT id) AS flight_count
FROM (
    SELECT 'unknown_airline' AS problem, airline_icao AS code, id
    FROM positions ANTI JOIN airlines ON icao = airline_icao
    WHERE airline_icao NOT IN ('N/A', '[]')
    UNION ALL SELECT 'unknown_airport', code, id FROM uses WHERE iata IS NULL
    UNION ALL SELECT 'no_continent', code, id FROM uses WHERE iata IS NOT NULL AND continent IS NULL
    UNION ALL SELECT 'no_coordinates', code, id FROM uses WHERE iata IS NOT NULL AND latitude + longitude IS NULL
)
WHERE code <> ''
GROUP BY ALL
