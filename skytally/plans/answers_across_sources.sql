-- The five answers of every month over archived files, snapshots, positions and responses together.
WITH stored AS (SELECT * FROM snapshots UNION ALL BY NAME SELECT * FROM {{import_snapshot_files}} WHERE good),
typed AS (
    (WITH snapshots AS (SELECT * FROM stored) SELECT * FROM {{typed_snapshots}})
    UNION ALL BY NAME SELECT * FROM {{enrich_flights}}
    UNION ALL BY NAME SELECT * FROM {{extract_zone_snapshots}}
),
scoped AS (SELECT strftime(time, '%Y-%m') AS scope, * FROM {{standardized_rows}} WHERE time IS NOT NULL)
SELECT * RENAME (scope AS month) FROM {{answers_by_scope}}
