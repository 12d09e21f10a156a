-- The greatest label and the greatest count of each league table.
SELECT 'airline' AS source, max(airlines) AS max_label, max(flight_count) AS max_count,
       arg_max(flight_count, airlines) AS label_count
FROM {{count_by_airline}}
UNION ALL
SELECT 'duration', max(difference)::VARCHAR, max(flight_count), arg_max(flight_count, difference)
FROM {{count_by_duration}}
UNION ALL
SELECT 'manufacturer', max(manufacturer), max(flight_count), arg_max(flight_count, manufacturer)
FROM {{count_by_manufacturer}}
