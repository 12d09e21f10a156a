-- Rows per manufacturer.
SELECT manufacturer, count(*) AS flight_count FROM {{cleaned_snapshots}} WHERE manufacturer <> 'NULL' GROUP BY 1
