-- The five answers with each flight counted once.
WITH flights AS {{cleaned_snapshots}}
(SELECT 'busiest_airline' AS question, NULL::VARCHAR AS continent, airlines AS name,
        count(DISTINCT flightid)::DOUBLE AS value
 FROM flights WHERE on_ground = 0 AND airlines IS NOT NULL GROUP BY airlines ORDER BY 4 DESC, 3 LIMIT 1)
UNION ALL
(SELECT 'regional_leader', origin_continent, airlines, count(DISTINCT flightid) FILTER (airlines IS NOT NULL) AS n
 FROM flights WHERE origin_continent = destination_continent GROUP BY origin_continent, airlines
 QUALIFY rank() OVER (PARTITION BY origin_continent ORDER BY n DESC) = 1)
UNION ALL
(SELECT 'longest_flight', NULL, flightid, epoch(coalesce(arrival, time)) - epoch(depart) AS trip
 FROM flights WHERE on_ground = 0 AND trip IS NOT NULL ORDER BY 4 DESC, 3 LIMIT 1)
UNION ALL
(SELECT 'mean_distance_origin', origin_continent, NULL, avg(km)
 FROM (SELECT origin_continent, flightid, avg(DISTINCT distance) AS km FROM flights WHERE distance <> 0 GROUP BY ALL)
 GROUP BY origin_continent)
UNION ALL
(SELECT 'mean_distance_destination', destination_continent, NULL, avg(km)
 FROM (SELECT destination_continent, flightid, avg(DISTINCT distance) AS km
       FROM flights WHERE distance <> 0 GROUP BY ALL)
 GROUP BY destination_continent)
UNION ALL
(SELECT 'top_manufacturer', NULL, manufacturer, count(DISTINCT flightid)
 FROM flights WHERE manufacturer <> 'NULL' GROUP BY manufacturer ORDER BY 4 DESC, 3 LIMIT 1)
