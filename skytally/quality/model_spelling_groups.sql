-- Each model spelling with the commonest spelling of its group.
SELECT model, row_count,
       first_value(model) OVER (PARTITION BY spelling ORDER BY row_count DESC, model) AS canonical_model,
       sum(row_count) OVER (PARTITION BY spelling)::BIGINT AS group_count
FROM (
    SELECT model, count(*) AS row_count, lower(trim(regexp_replace(model, '[ \t\x{00A0}]+', ' ', 'g'), ' ')) AS spelling
    FROM {{cleaned_snapshots}}
    WHERE model IS NOT NULL
    GROUP BY model
)
