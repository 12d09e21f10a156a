-- Snapshot text as the typed flight table.
SELECT * EXCLUDE (file_path) FROM {{cleaned_snapshots}}
