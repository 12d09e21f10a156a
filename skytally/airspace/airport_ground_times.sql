-- How long flights were seen standing at each airport without being seen anywhere else in between.
WITH moments AS (
    SELECT id, time, if(count(iata) = count(*) AND min(iata) = max(iata), min(iata), NULL) AS iata
    FROM (
        SELECT id, time, iata FROM positions JOIN {{nearest_airport}} USING (id, latitude, longitude)
        WHERE on_ground = 1
        UNION ALL
        SELECT id, time, NULL FROM positions WHERE on_ground = 0
    )
    WHERE time IS NOT NULL
    GROUP BY id, time
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY time)
              - row_number() OVER (PARTITION BY id, iata ORDER BY time) AS visit
    FROM moments
)
SELECT iata, count(DISTINCT id) AS flight_count, avg(stay) AS mean_seconds, max(stay) AS max_seconds,
       count(DISTINCT id) FILTER (stay >= 86400) AS parked_count
FROM (SELECT iata, id, max(time) - min(time) AS stay FROM numbered WHERE iata IS NOT NULL GROUP BY iata, id, visit)
GROUP BY iata
