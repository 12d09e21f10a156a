-- The five answers over all landed positions and over the ten newest of each run and zone.
WITH zoned AS (
    SELECT * FROM {{zoned_positions}}
    QUALIFY row_number() OVER (
        PARTITION BY run_at, zonename
        ORDER BY time DESC NULLS LAST, id, on_ground NULLS FIRST, airline_icao NULLS FIRST,
                 origin_airport_iata NULLS FIRST, destination_airport_iata NULLS FIRST, latitude, longitude
    ) <= 10
),
typed AS (SELECT true AS scope, * FROM {{enriched_rows}} UNION ALL SELECT false, * FROM {{enriched_positions}}),
scoped AS {{standardized_rows}}
SELECT * RENAME (scope AS capped) FROM {{answers_by_scope}}
