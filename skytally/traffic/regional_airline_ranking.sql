-- Airlines ranked by regional rows within each continent.
SELECT origin_continent, airlines, count(airlines) AS flight_count,
       rank() OVER (PARTITION BY origin_continent ORDER BY count(airlines) DESC)::INTEGER AS rank
FROM {{cleaned_snapshots}}
WHERE origin_continent = destination_continent
GROUP BY origin_continent, airlines
