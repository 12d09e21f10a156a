-- Traffic between each two continents.
SELECT origin_continent, destination_continent, count(*) AS row_count, count(DISTINCT flightid) AS flight_count,
       count(*) / sum(count(*)) OVER (PARTITION BY origin_continent) AS origin_share,
       avg(nullif(distance, 0)) AS avg_distance
FROM {{cleaned_snapshots}}
GROUP BY origin_continent, destination_continent
