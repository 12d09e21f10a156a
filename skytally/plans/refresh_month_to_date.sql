-- The results table after the default refreshes.
WITH scoped AS (
    SELECT scope, f.*
    FROM (SELECT unnest(['2023-12-31 22:00', '2024-01-15 10:00', '2024-01-15 12:00'])::TIMESTAMP AS scope)
    JOIN {{cleaned_snapshots}} f ON time BETWEEN date_trunc('month', scope) AND scope
)
SELECT strftime(scope, '%Y%m%d') AS run_date, strftime(scope, '%Y%m%d%H%M') AS run_stamp, * EXCLUDE (scope)
FROM {{answers_by_scope}}
