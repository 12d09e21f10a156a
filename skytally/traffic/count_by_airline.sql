-- Airborne rows per airline.
SELECT airlines, count(*) AS flight_count
FROM {{cleaned_snapshots}}
WHERE on_ground = 0 AND airlines IS NOT NULL
GROUP BY airlines
