-- Missing, unreadable and distinct values per zone and column.
WITH judged AS (
    SELECT zonename, column_name, text, text IS NULL OR text IN {{missing_markers}} AS missing,
           coalesce(CASE
               WHEN column_name = 'on_ground' THEN text IN ('0', '1')
               WHEN column_name IN ('time', 'depart', 'arrival')
                   THEN length(text) = 19 AND try_strptime(text, '%Y-%m-%d %H:%M:%S')::VARCHAR = text
               WHEN column_name = 'distance'
                   THEN regexp_full_match(text, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                        AND isfinite(try_cast(trim(text) AS DOUBLE))
               ELSE true END, false) AS readable
    FROM snapshots UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        on_ground, time, airlines, model, distance, depart, arrival, origin_continent, destination_continent))
)
SELECT zonename, column_name, count(*) AS row_count, count(*) FILTER (missing) AS missing_count,
       count(*) FILTER (NOT missing AND NOT readable) AS unreadable_count,
       count(DISTINCT text) FILTER (NOT missing AND readable) AS distinct_count
FROM judged
GROUP BY ALL
