-- The positions between two different listed airports, with the airports' places and the distance between them.
SELECT p.*, o.iata AS origin, d.iata AS destination, lat1, lon1, lat2, lon2, {{great_circle_km}} AS direct_km
FROM positions p
JOIN airports o(iata, lat1, lon1) ON o.iata = origin_airport_iata
JOIN airports d(iata, lat2, lon2) ON d.iata = destination_airport_iata
WHERE origin_airport_iata <> destination_airport_iata
