-- Flights out of and into each airport per day.
WITH dated AS (
    SELECT *, make_timestamp(min(time) OVER (PARTITION BY id) * 1000000)::DATE AS first_day,
           make_timestamp(max(time) OVER (PARTITION BY id) * 1000000)::DATE AS last_day
    FROM positions
),
moves AS (
    SELECT id, origin_airport_iata AS iata, first_day AS day, 1 AS sign FROM dated
    UNION
    SELECT id, destination_airport_iata, last_day, -1 FROM dated
)
SELECT iata, day, count(*) FILTER (sign = 1) AS outbound, count(*) FILTER (sign = -1) AS inbound,
       sum(sign)::BIGINT AS net, sum(sum(sign)) OVER (PARTITION BY iata ORDER BY day)::BIGINT AS running_net
FROM moves SEMI JOIN airports USING (iata)
WHERE day IS NOT NULL
GROUP BY iata, day
