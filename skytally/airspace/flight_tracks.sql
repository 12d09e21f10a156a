-- One record per flight.
SELECT id, count(*) AS point_count, make_timestamp(min(time) * 1000000) AS first_seen,
       make_timestamp(max(time) * 1000000) AS last_seen, coalesce(sum(km), 0) AS track_km,
       max(gap_seconds) AS max_gap_seconds
FROM {{track_legs}}
GROUP BY id
