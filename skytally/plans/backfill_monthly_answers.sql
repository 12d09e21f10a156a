-- The five answers of every month, per zone and worldwide.
WITH scoped AS (
    SELECT {'month': strftime(time, '%Y-%m'), 'zonename': area} AS scope, *
    FROM (SELECT *, unnest([zonename, NULL]) AS area FROM {{cleaned_snapshots}} WHERE time IS NOT NULL)
)
SELECT scope.month AS month, scope.zonename AS zonename, * EXCLUDE (scope) FROM {{answers_by_scope}}
