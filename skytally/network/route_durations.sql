-- The trip times of completed flights per route.
SELECT origin, destination, count(*) AS flight_count, min(arrival - depart) AS min_seconds,
       quantile_cont(arrival - depart, 0.5) AS median_seconds, quantile_cont(arrival - depart, 0.9) AS p90_seconds,
       max(arrival - depart) AS max_seconds
FROM (SELECT DISTINCT id, origin, destination FROM {{routed_positions}}) JOIN {{latest_facts}} USING (id)
WHERE arrival > depart
GROUP BY ALL
