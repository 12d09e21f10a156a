-- The ten busiest routes out of each continent, with their leading airline.
WITH routed AS {{routed_positions}},
routes AS (
    SELECT regexp_replace(a.continent, '(North|South) America', 'America', 'g') AS continent, origin, destination,
           count(DISTINCT id) AS flight_count
    FROM routed JOIN {{airport_lookup}} a ON iata = origin
    WHERE a.continent IS NOT NULL
    GROUP BY ALL
),
carriers AS (
    SELECT origin, destination, airline_icao AS top_icao, count(DISTINCT id) AS top_count
    FROM routed SEMI JOIN airlines ON icao = airline_icao
    GROUP BY origin, destination, airline_icao
    QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY top_count DESC, airline_icao) = 1
)
SELECT continent,
       row_number() OVER (PARTITION BY continent ORDER BY flight_count DESC, origin, destination)::INTEGER AS place,
       origin, destination, flight_count, top_icao, top_count
FROM routes LEFT JOIN carriers USING (origin, destination)
QUALIFY place <= 10
