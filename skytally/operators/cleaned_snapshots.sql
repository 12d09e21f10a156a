-- Every snapshot row, typed and cleaned, with the path it is stored under.
WITH typed AS {{typed_snapshots}}
SELECT * FROM {{standardized_rows}}
