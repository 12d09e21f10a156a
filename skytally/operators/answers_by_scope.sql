-- The five answers for each scope of the enclosing statement's "scoped" table of cleaned flights.
(SELECT scope, 'busiest_airline' AS question, NULL::VARCHAR AS continent, airlines AS name, count(*)::DOUBLE AS value
 FROM scoped WHERE on_ground = 0 AND airlines IS NOT NULL GROUP BY scope, airlines
 QUALIFY row_number() OVER (PARTITION BY scope ORDER BY count(*) DESC, airlines) = 1)
UNION ALL
(SELECT scope, 'regional_leader', origin_continent, airlines, count(airlines)
 FROM scoped WHERE origin_continent = destination_continent GROUP BY scope, origin_continent, airlines
 QUALIFY rank() OVER (PARTITION BY scope, origin_continent ORDER BY count(airlines) DESC) = 1)
UNION ALL
(SELECT scope, 'longest_flight', NULL, flightid, epoch(coalesce(arrival, time)) - epoch(depart) AS trip
 FROM scoped WHERE on_ground = 0 AND trip IS NOT NULL
 QUALIFY row_number() OVER (PARTITION BY scope ORDER BY trip DESC, flightid) = 1)
UNION ALL
(SELECT scope, 'mean_distance_origin', origin_continent, NULL, avg(distance)
 FROM scoped WHERE distance <> 0 GROUP BY scope, origin_continent)
UNION ALL
(SELECT scope, 'mean_distance_destination', destination_continent, NULL, avg(distance)
 FROM scoped WHERE distance <> 0 GROUP BY scope, destination_continent)
UNION ALL
(SELECT scope, 'top_manufacturer', NULL, manufacturer, count(*)
 FROM scoped WHERE manufacturer <> 'NULL' GROUP BY scope, manufacturer
 QUALIFY row_number() OVER (PARTITION BY scope ORDER BY count(*) DESC, manufacturer) = 1)
