-- The least-squares line of trip time on route length per model.
WITH examples AS (
    SELECT model, direct_km AS km, arrival - depart AS trip
    FROM (SELECT DISTINCT id, origin, destination, direct_km FROM {{routed_positions}}) JOIN {{latest_facts}} USING (id)
    WHERE model IS NOT NULL AND arrival > depart AND direct_km IS NOT NULL
),
lines AS (
    SELECT model, count(*) AS example_count, regr_intercept(trip, km) AS base_seconds,
           regr_slope(trip, km) AS seconds_per_km
    FROM examples
    GROUP BY model
    HAVING count(*) >= 10 AND max(km) - min(km) > 1
)
SELECT lines.*, sqrt(avg(pow(trip - base_seconds - seconds_per_km * km, 2))) AS rmse_seconds
FROM lines JOIN examples USING (model)
GROUP BY ALL
