-- The snapshot columns and run_at for the enclosing statement's "zoned" table of positions.
WITH airport AS (SELECT * FROM {{airport_lookup}} WHERE iata <> ''),
aircraft AS (SELECT *, latitude AS lat1, longitude AS lon1 FROM zoned),
outbound AS (
    SELECT aircraft.*, continent AS origin_continent, {{great_circle_km}} AS flown
    FROM aircraft LEFT JOIN airport a(iata, lat2, lon2) ON iata = origin_airport_iata
)
SELECT on_ground,
       nullif(p.id, '') AS flightid,
       make_timestamp(p.time * 1000000) AS time,
       nullif(l.name, '') AS airlines,
       d.model,
       flown + {{great_circle_km}} AS distance,
       make_timestamp(d.depart * 1000000) AS depart,
       make_timestamp(d.arrival * 1000000) AS arrival,
       nullif(p.origin_continent, '') AS origin_continent,
       nullif(a.continent, '') AS destination_continent,
       nullif(p.zonename, '') AS zonename,
       p.run_at
FROM outbound p
LEFT JOIN airport a(iata, lat2, lon2) ON iata = destination_airport_iata
LEFT JOIN {{last_fetches}} d ON d.id = p.id AND d.run_at = p.run_at
LEFT JOIN {{airline_lookup}} l ON l.icao = p.airline_icao
