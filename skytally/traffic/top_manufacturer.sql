-- The leading manufacturer, over all rows and over the airborne ones.
SELECT active_only, manufacturer, count(*) AS flight_count
FROM (SELECT *, unnest([false, true]) AS active_only FROM {{cleaned_snapshots}})
WHERE manufacturer <> 'NULL' AND (NOT active_only OR on_ground = 0)
GROUP BY active_only, manufacturer
QUALIFY row_number() OVER (PARTITION BY active_only ORDER BY count(*) DESC, manufacturer) = 1
