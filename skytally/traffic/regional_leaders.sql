-- Each continent's leading regional airlines, over all rows and over the airborne ones.
SELECT active_only, origin_continent, airlines, count(airlines) AS flight_count,
       rank() OVER (PARTITION BY active_only, origin_continent ORDER BY count(airlines) DESC)::INTEGER AS rank
FROM (SELECT *, unnest([false, true]) AS active_only FROM {{cleaned_snapshots}})
WHERE origin_continent = destination_continent AND (NOT active_only OR on_ground = 0)
GROUP BY active_only, origin_continent, airlines
QUALIFY rank = 1
