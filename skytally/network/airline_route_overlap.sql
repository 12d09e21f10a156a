-- Each airline's three rivals with the most similar network.
WITH flown AS (
    SELECT *, count(*) OVER (PARTITION BY airline_icao) AS routes
    FROM (SELECT DISTINCT airline_icao, origin, destination FROM {{routed_positions}})
    SEMI JOIN airlines ON icao = airline_icao
),
pairs AS (
    SELECT a.airline_icao, b.airline_icao AS rival_icao, count(*) AS shared_routes,
           count(*) / (min(a.routes) + min(b.routes) - count(*)) AS overlap
    FROM flown a JOIN flown b USING (origin, destination)
    WHERE a.airline_icao <> b.airline_icao
    GROUP BY 1, 2
)
SELECT airline_icao, row_number() OVER (PARTITION BY airline_icao ORDER BY overlap DESC, rival_icao)::INTEGER AS place,
       rival_icao, shared_routes, overlap
FROM pairs
QUALIFY place <= 3
