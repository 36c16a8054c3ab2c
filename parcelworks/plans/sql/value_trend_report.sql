WITH pairs AS MATERIALIZED (
    SELECT variable, x, taxvaluedollarcnt AS y FROM (${training_homes})
    UNPIVOT (x FOR variable IN (calculatedfinishedsquarefeet, age, roomcnt))),
lines AS (
    SELECT variable, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM pairs GROUP BY variable HAVING min(x) < max(x))
SELECT variable, coalesce(n, 0) AS n, r AS spearman_r, p_value, slope, intercept
FROM (SELECT unnest(['calculatedfinishedsquarefeet', 'age', 'roomcnt']) AS variable)
LEFT JOIN (${spearman}) USING (variable)
LEFT JOIN lines USING (variable)
