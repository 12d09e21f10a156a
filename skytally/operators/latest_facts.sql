-- Each flight's latest non-null departure, arrival and model.
SELECT id,
       last(depart ORDER BY run_at, fetch_id) FILTER (depart IS NOT NULL) AS depart,
       last(arrival ORDER BY run_at, fetch_id) FILTER (arrival IS NOT NULL) AS arrival,
       last(model ORDER BY run_at, fetch_id) FILTER (model IS NOT NULL) AS model,
       min(run_at) AS first_run,
       max(run_at) AS last_run
FROM {{flat_details}}
GROUP BY id
