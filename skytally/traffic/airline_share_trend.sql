-- Each airline's daily rank and seven-day share.
SELECT airlines, day, day_count,
       rank() OVER (PARTITION BY day ORDER BY day_count DESC)::INTEGER AS day_rank,
       sum(day_count) OVER (PARTITION BY airlines ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS week_count,
       week_count / sum(day_count) OVER (ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING) AS week_share
FROM (
    SELECT airlines, time::DATE AS day, count(*) AS day_count
    FROM {{cleaned_snapshots}}
    WHERE on_ground = 0 AND time IS NOT NULL AND airlines IS NOT NULL
    GROUP BY ALL
)
