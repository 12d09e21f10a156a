-- One row per distinct cleaned observation.
SELECT on_ground, flightid, time, airlines, model, distance, depart, arrival, origin_continent, destination_continent,
       string_agg(DISTINCT zonename, ',' ORDER BY zonename) AS zonenames, count(*) AS copies
FROM {{cleaned_snapshots}}
GROUP BY ALL
