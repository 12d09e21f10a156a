-- The last document of each flight and run.
SELECT * FROM {{flat_details}} QUALIFY row_number() OVER (PARTITION BY id, run_at ORDER BY fetch_id DESC) = 1
