WITH pairs AS (
    SELECT variable, x, logerror AS y FROM (${sales_with_parcels})
    UNPIVOT (x FOR variable IN (taxvaluedollarcnt, yearbuilt, calculatedfinishedsquarefeet,
        lotsizesquarefeet)))
SELECT variable, alternative, coalesce(n, 0) AS n, r,
       CASE alternative WHEN 'two-sided' THEN p_value
                        WHEN if(r > 0, 'greater', 'less') THEN p_value / 2
                        ELSE 1 - p_value / 2 END AS p_value
FROM (
    SELECT variable, unnest(['two-sided', 'less', 'greater']) AS alternative
    FROM (SELECT unnest(['taxvaluedollarcnt', 'yearbuilt', 'calculatedfinishedsquarefeet',
        'lotsizesquarefeet'])
          AS variable))
LEFT JOIN (${spearman}) USING (variable)
