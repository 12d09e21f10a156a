-- The faults of each run's reports.
SELECT run_at, count(*) AS row_count,
       count(*) - count(DISTINCT (id, time, on_ground, airline_icao, origin_airport_iata, destination_airport_iata,
                                  latitude, longitude)) AS repeated_count,
       count(*) FILTER (time IS NULL) AS undated_count,
       count(*) FILTER (epoch(run_at) - time > 7200) AS late_count,
       count(*) - count(*) FILTER (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) AS unlocated_count,
       count(*) FILTER (described IS NULL) AS no_details_count,
       max(epoch(run_at)::BIGINT - time) AS max_delay_seconds
FROM positions
LEFT JOIN (SELECT DISTINCT id, run_at, true AS described FROM flight_details) USING (id, run_at)
GROUP BY run_at
