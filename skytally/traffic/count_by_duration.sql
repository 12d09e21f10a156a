-- Airborne rows per departure minus arrival.
SELECT (epoch(depart) - epoch(arrival))::BIGINT AS difference, count(*) AS flight_count
FROM {{cleaned_snapshots}}
WHERE on_ground = 0
GROUP BY 1
