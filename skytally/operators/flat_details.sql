-- Detail documents as flat rows.
SELECT id, run_at, fetch_id, d.time.real.departure AS depart, d.time.real.arrival AS arrival,
       nullif(d.aircraft.model.text, '') AS model
FROM flight_details d
