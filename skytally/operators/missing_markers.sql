-- The ways in which snapshot files spell a missing value.
SELECT unnest(['', 'nan', 'NaN', 'None', 'N/A', 'NA', 'NULL', 'null'])
