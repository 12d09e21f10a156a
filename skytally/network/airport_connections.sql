-- Arrivals and the departures 45 minutes to three hours after them, per airport.
WITH timed AS (SELECT * FROM positions JOIN {{latest_facts}} USING (id)),
arrivals AS (SELECT DISTINCT id, destination_airport_iata AS iata, arrival FROM timed WHERE arrival IS NOT NULL),
departures AS (SELECT DISTINCT id, origin_airport_iata AS iata, depart FROM timed),
onward AS (
    SELECT a.iata, a.id, count(d.id) AS connections
    FROM arrivals a
    LEFT JOIN departures d
      ON d.iata = a.iata AND d.id <> a.id AND depart >= arrival + 2700 AND depart <= arrival + 10800
    GROUP BY ALL
)
SELECT iata, count(*) AS arrival_count, sum(connections)::BIGINT AS connection_count,
       count(*) FILTER (connections > 0) AS connected_arrivals
FROM onward SEMI JOIN airports USING (iata)
GROUP BY iata
