-- Each flight's newest report.
SELECT *, min(time) OVER (PARTITION BY id) AS first_time
FROM positions
WHERE time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY time DESC, run_at DESC, on_ground DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
             airline_icao DESC NULLS LAST, origin_airport_iata DESC NULLS LAST, destination_airport_iata DESC NULLS LAST
) = 1
