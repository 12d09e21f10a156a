-- Files and rows per folder of the archive.
SELECT parts[2] AS folder_zone, parts[3] AS folder_year, parts[4] AS folder_month,
       len(parts) = 6 AND file_path GLOB 'Flights/*/*/*/*[0-9]/flights[0-9]*.csv' AS loadable,
       count(DISTINCT file_path) AS file_count, count(*) AS row_count, count(*) FILTER (time IS NULL) AS undated_count,
       count(time) FILTER (year(time)::VARCHAR IS DISTINCT FROM parts[3] OR monthname(time) IS DISTINCT FROM parts[4])
           AS other_month_count
FROM (SELECT *, string_split(file_path, '/') AS parts FROM {{typed_snapshots}})
GROUP BY 1, 2, 3, 4
