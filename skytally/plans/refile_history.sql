-- The day folders of the refiled history.
SELECT zonename, year(time)::INTEGER AS year, month(time)::INTEGER AS month, day(time)::INTEGER AS day,
       monthname(time) AS month_name, count(*) AS row_count, count(DISTINCT file_path) AS source_files,
       strftime(min(time), '%Y%m%d%H%M') AS first_stamp, strftime(max(time), '%Y%m%d%H%M') AS last_stamp
FROM {{cleaned_snapshots}}
WHERE time IS NOT NULL
GROUP BY ALL
