-- The airline with the most airborne rows.
SELECT * FROM {{count_by_airline}} ORDER BY flight_count DESC, airlines LIMIT 1
