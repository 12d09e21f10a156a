-- Flights and models per airline and manufacturer.
SELECT airlines, manufacturer, count(DISTINCT flightid) AS flight_count, count(DISTINCT model) AS model_count,
       count(DISTINCT flightid) / sum(count(DISTINCT flightid)) OVER (PARTITION BY airlines) AS share
FROM {{cleaned_snapshots}}
WHERE airlines IS NOT NULL AND model IS NOT NULL
GROUP BY airlines, manufacturer
