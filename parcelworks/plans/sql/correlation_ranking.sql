WITH measures AS MATERIALIZED (
    SELECT parcelid, COLUMNS(lambda c: NOT regexp_matches(c, '(parcelid|county|desc|date)$'))::DOUBLE
    FROM (${training_homes}))
SELECT column_name, other_column, r,
       row_number() OVER (PARTITION BY column_name ORDER BY r DESC NULLS LAST, other_column)::INTEGER
           AS position
FROM (${pairwise_correlations})
