-- The dated reports that land within each waiting time, and those that do not.
SELECT wait_hours, count(*) FILTER (epoch(run_at) - time BETWEEN 0 AND wait_hours * 3600) AS kept_count,
       count(*) - kept_count AS lost_count, kept_count / count(*) AS kept_share
FROM (SELECT *, unnest([1, 2, 3, 6, 12, 24, 48, 96]) AS wait_hours FROM positions WHERE time IS NOT NULL)
GROUP BY wait_hours
