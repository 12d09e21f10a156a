-- The three models with the most flights out of each country.
WITH models AS (
    SELECT id, last(model ORDER BY run_at, fetch_id) AS model
    FROM {{flat_details}} d
    WHERE d.model NOT IN {{missing_markers}}
    GROUP BY id
)
SELECT country, row_number() OVER (PARTITION BY country ORDER BY count(DISTINCT id) DESC, model)::INTEGER AS place,
       model, count(DISTINCT id) AS flight_count
FROM positions JOIN models USING (id) JOIN {{airport_lookup}} ON iata = origin_airport_iata
WHERE country IS NOT NULL
GROUP BY country, model
QUALIFY place <= 3
