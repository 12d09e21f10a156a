-- The rows of the enclosing statement's "typed" table with names cleaned and the manufacturer added.
SELECT *, string_split(model, ' ')[1] AS manufacturer
FROM (
    SELECT * REPLACE (
        CASE WHEN airlines NOT IN {{missing_markers}} THEN airlines END AS airlines,
        CASE WHEN model NOT IN {{missing_markers}} THEN model END AS model,
        coalesce(distance, 0) AS distance,
        CASE WHEN origin_continent NOT IN {{missing_markers}}
             THEN regexp_replace(origin_continent, '(North|South) America', 'America', 'g')
        END AS origin_continent,
        CASE WHEN destination_continent NOT IN {{missing_markers}}
             THEN regexp_replace(destination_continent, '(North|South) America', 'America', 'g')
        END AS destination_continent)
    FROM typed
)
