WITH known AS (
    SELECT 'logerror' AS column_name, logerror AS x FROM predictions_2017
    UNION ALL
    SELECT column_name, x FROM properties_2017
    UNPIVOT (x FOR column_name IN (
        taxvaluedollarcnt, structuretaxvaluedollarcnt, landtaxvaluedollarcnt, taxamount,
        calculatedfinishedsquarefeet)))
SELECT column_name, unnest([0.005, 0.25, 0.5, 0.75, 0.98, 0.99, 0.9965]::DOUBLE[]) AS probability, count(x)
       AS n,
       unnest(quantile_cont(x, [0.005, 0.25, 0.5, 0.75, 0.98, 0.99, 0.9965])) AS quantile_value
FROM (
    SELECT unnest(['logerror', 'taxvaluedollarcnt', 'structuretaxvaluedollarcnt', 'landtaxvaluedollarcnt',
                   'taxamount', 'calculatedfinishedsquarefeet']) AS column_name)
LEFT JOIN known USING (column_name)
GROUP BY column_name
