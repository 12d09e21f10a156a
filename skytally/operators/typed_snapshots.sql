-- Snapshot rows with their flag, times and distance parsed; unreadable text is null.
WITH parsed AS (
    SELECT *,
           try_strptime(time, '%Y-%m-%d %H:%M:%S') AS t,
           try_strptime(depart, '%Y-%m-%d %H:%M:%S') AS d,
           try_strptime(arrival, '%Y-%m-%d %H:%M:%S') AS a,
           CASE WHEN regexp_full_match(distance, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(trim(distance) AS DOUBLE) END AS km
    FROM snapshots
)
SELECT file_path,
       CASE on_ground WHEN '0' THEN 0 WHEN '1' THEN 1 END AS on_ground,
       flightid,
       CASE WHEN length(time) = 19 AND t::VARCHAR = time THEN t END AS time,
       airlines,
       model,
       CASE WHEN isfinite(km) THEN km END AS distance,
       CASE WHEN length(depart) = 19 AND d::VARCHAR = depart THEN d END AS depart,
       CASE WHEN length(arrival) = 19 AND a::VARCHAR = arrival THEN a END AS arrival,
       origin_continent,
       destination_continent,
       zonename
FROM parsed
