-- The positions with misspelt codes corrected and blank ones taken from the same flight.
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM positions),
listed AS (SELECT 1 AS field, icao AS code FROM airlines UNION SELECT unnest([2, 3]), iata FROM airports),
resolved AS (
    SELECT c.*, coalesce(sent.code, tidied.code) AS known
    FROM (SELECT row_no, id, unnest([1, 2, 3]) AS field,
                 unnest([airline_icao, origin_airport_iata, destination_airport_iata]) AS code
          FROM numbered) c
    LEFT JOIN listed sent ON sent.field = c.field AND sent.code = c.code
    LEFT JOIN listed tidied ON tidied.field = c.field AND tidied.code = upper(trim(c.code, ' '))
),
agreed AS (SELECT id, field, min(known) AS sole FROM resolved GROUP BY ALL HAVING count(DISTINCT known) = 1),
mended AS (
    SELECT row_no, list(fixed ORDER BY field) AS codes,
           count(*) FILTER (fixed IS DISTINCT FROM code)::INTEGER AS repairs
    FROM (SELECT *, coalesce(known, CASE WHEN coalesce(code, '') IN ('', 'N/A', '[]') THEN sole END, code) AS fixed
          FROM resolved LEFT JOIN agreed USING (id, field))
    GROUP BY row_no
)
SELECT * EXCLUDE (row_no, codes)
       REPLACE (codes[1] AS airline_icao, codes[2] AS origin_airport_iata, codes[3] AS destination_airport_iata)
FROM numbered JOIN mended USING (row_no)
