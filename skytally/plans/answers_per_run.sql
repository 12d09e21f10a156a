-- The five answers of each run.
WITH typed AS {{enriched_positions}},
scoped AS (SELECT run_at AS scope, * FROM {{standardized_rows}})
SELECT * RENAME (scope AS run_at) FROM {{answers_by_scope}}
