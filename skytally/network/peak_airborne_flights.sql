-- The most flights in the air at once, per listed airline and for all.
WITH trips AS (
    SELECT id, depart, coalesce(arrival, last_time) AS finish
    FROM (SELECT id, max(time) AS last_time FROM positions GROUP BY id) JOIN {{latest_facts}} USING (id)
    WHERE finish > depart
),
members AS (
    SELECT id, airline_icao FROM positions SEMI JOIN airlines ON icao = airline_icao
    UNION
    SELECT id, NULL FROM positions
),
aloft AS (
    SELECT *, sum(step) OVER (PARTITION BY airline_icao ORDER BY moment) AS flying
    FROM (SELECT airline_icao, unnest([depart, finish]) AS moment, unnest([1, -1]) AS step
          FROM trips JOIN members USING (id))
)
SELECT airline_icao, count(*) FILTER (step = 1) AS flight_count, max(flying)::BIGINT AS peak_count,
       make_timestamp(first(moment ORDER BY flying DESC, moment) * 1000000) AS peak_at
FROM aloft
GROUP BY airline_icao
