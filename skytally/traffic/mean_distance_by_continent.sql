-- The mean known distance per side and continent.
SELECT side, continent, avg(distance) AS avg_distance
FROM (
    SELECT unnest(['origin', 'destination']) AS side, unnest([origin_continent, destination_continent]) AS continent,
           distance
    FROM {{cleaned_snapshots}}
)
WHERE distance <> 0
GROUP BY ALL
