-- The enriched positions with the arrivals that later runs learned of.
WITH history AS (SELECT row_number() OVER () AS row_no, * FROM {{enriched_positions}})
SELECT h.* EXCLUDE (row_no) REPLACE (coalesce(h.arrival, make_timestamp(d.arrival * 1000000)) AS arrival),
       h.arrival IS NULL AND d.arrival IS NOT NULL AS backfilled
FROM history h
LEFT JOIN (SELECT * FROM {{flat_details}} WHERE arrival IS NOT NULL) d ON d.id = h.flightid AND d.run_at > h.run_at
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY d.run_at DESC, d.fetch_id DESC) = 1
