-- Each zone's two-hour slots against the same slot of the seven days before.
WITH counts AS (
    SELECT zonename, time::DATE AS day, hour(time) // 2 AS slot, count(DISTINCT flightid) AS flights
    FROM {{cleaned_snapshots}}
    WHERE time IS NOT NULL
    GROUP BY ALL
),
calendar AS (SELECT DISTINCT day - back::INTEGER AS day FROM counts, range(8) r(back)),
filled AS (
    SELECT zonename, day, slot, coalesce(flights, 0) AS flight_count
    FROM (SELECT * FROM (SELECT DISTINCT zonename FROM counts), calendar, range(12) r(slot))
    LEFT JOIN counts USING (zonename, day, slot)
)
SELECT zonename, day + to_hours(2 * slot) AS slot_start, flight_count, avg(flight_count) OVER w AS baseline,
       CASE WHEN min(flight_count) OVER w < max(flight_count) OVER w
            THEN (flight_count - baseline) / stddev_samp(flight_count) OVER w END AS score
FROM filled
WINDOW w AS (PARTITION BY zonename, slot ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY day IN (SELECT day FROM counts) AND day >= (SELECT min(day) + 7 FROM counts)
