-- The longest airborne trip by each measure.
SELECT *
FROM (
    SELECT unnest(['duration', 'distance']) AS measured_by, flightid,
           unnest([epoch(coalesce(arrival, time)) - epoch(depart), nullif(distance, 0)]) AS measure
    FROM {{cleaned_snapshots}}
    WHERE on_ground = 0
)
WHERE measure IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY measured_by ORDER BY measure DESC, flightid) = 1
