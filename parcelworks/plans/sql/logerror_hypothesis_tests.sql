WITH train AS MATERIALIZED (${training_homes}),
groupings AS (
    SELECT 'county' AS variable, county AS level, logerror AS y FROM train
    UNION ALL
    SELECT 'airconditioningdesc', airconditioningdesc, logerror FROM train
    WHERE airconditioningdesc IN ('None', 'Central', 'Yes', 'Wall Unit')),
pairs AS (
    SELECT variable, x, logerror AS y FROM train
    UNPIVOT (x FOR variable IN (taxvaluedollarcnt, yearbuilt, calculatedfinishedsquarefeet))),
results AS (
    SELECT variable, n, h_statistic AS statistic, p_value FROM (${kruskal_wallis})
    UNION ALL
    SELECT variable, n, r, p_value FROM (${spearman}))
SELECT variable, test_name, coalesce(n, 0) AS n, statistic, p_value
FROM (VALUES ('county', 'kruskal'), ('airconditioningdesc', 'kruskal'), ('taxvaluedollarcnt', 'spearman'),
             ('yearbuilt', 'spearman'), ('calculatedfinishedsquarefeet', 'spearman')
     ) AS questions (variable, test_name)
LEFT JOIN results USING (variable)
