-- The last document known at each sighting.
SELECT p.id, p.run_at, fetch_id, (epoch(p.run_at) - epoch(d.run_at))::BIGINT AS age_seconds,
       make_timestamp(depart * 1000000) AS depart, make_timestamp(arrival * 1000000) AS arrival, model
FROM (SELECT DISTINCT id, run_at FROM positions) p
ASOF LEFT JOIN {{last_fetches}} d ON d.id = p.id AND d.run_at <= p.run_at
