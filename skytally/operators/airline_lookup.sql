-- The first entry of each airline code, with the two placeholders after the list.
SELECT icao, name, code, count(*) OVER (PARTITION BY icao) AS entry_count
FROM (
    SELECT 0 AS part, ord, name, code, icao FROM airlines WHERE icao IS NOT NULL
    UNION ALL VALUES (1, 0, 'N/A', 'N/A', 'N/A'), (1, 1, 'N/A', 'N/A', '[]')
)
QUALIFY row_number() OVER (PARTITION BY icao ORDER BY part, ord) = 1
