-- Every response with its verdict and, if it is good, its values. The wording of reasons is not restated.
-- DuckDB's JSON reader also takes NaN, Infinity and trailing commas, so those are looked for outside the strings.
WITH documents AS (
    SELECT *, regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g') AS skeleton,
           CASE WHEN json_valid(payload) AND NOT regexp_matches(skeleton, '(?i)nan|inf|,\s*[\]}]') THEN payload END AS j
    FROM payloads
),
judged AS (
    SELECT *, coalesce(
        json_type(j) = 'OBJECT' AND json_type(j, '$.id') = 'VARCHAR' AND (j ->> '$.id') <> ''
        AND (coalesce(json_type(j, '$.time'), 'NULL') = 'NULL'
             OR json_type(j, '$.time') LIKE '%BIGINT' AND try_cast(j ->> '$.time' AS BIGINT) IS NOT NULL)
        AND (coalesce(json_type(j, '$.on_ground'), 'NULL') = 'NULL'
             OR json_type(j, '$.on_ground') LIKE '%BIGINT' AND try_cast(j ->> '$.on_ground' AS INTEGER) IS NOT NULL)
        AND coalesce(json_type(j, '$.airline_icao'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(j, '$.origin_airport_iata'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(j, '$.destination_airport_iata'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(j, '$.latitude'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        AND coalesce(json_type(j, '$.longitude'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'),
        false) AS good
    FROM documents
)
SELECT payload_id, zonename, run_at, good,
       report ->> '$.id' AS id,
       (report ->> '$.time')::BIGINT AS time,
       (report ->> '$.on_ground')::INTEGER AS on_ground,
       report ->> '$.airline_icao' AS airline_icao,
       report ->> '$.origin_airport_iata' AS origin_airport_iata,
       report ->> '$.destination_airport_iata' AS destination_airport_iata,
       (report ->> '$.latitude')::DOUBLE AS latitude,
       (report ->> '$.longitude')::DOUBLE AS longitude
FROM (SELECT *, CASE WHEN good THEN j END AS report FROM judged)
