-- The five answers over the snapshot files of January 2024.
WITH scoped AS (
    SELECT 0 AS scope, * FROM {{cleaned_snapshots}}
    WHERE file_path GLOB 'Flights/*/2024/January/*[0-9]/flights[0-9]*.csv' AND len(string_split(file_path, '/')) = 6
)
SELECT * EXCLUDE (scope) FROM {{answers_by_scope}}
