WITH cells AS (
    SELECT method, column_name, x, x - avg(x) OVER (PARTITION BY method, column_name) AS gap
    FROM (
        SELECT 'none' AS method, * FROM (${wrangle_properties})
        UNION ALL SELECT 'iqr', * FROM (${trim_outliers_iqr})
        UNION ALL SELECT 'quantile', * FROM (${trim_outliers_quantile}))
    UNPIVOT (x FOR column_name IN (logerror, taxvaluedollarcnt, structuretaxvaluedollarcnt))),
shapes AS (
    SELECT method, column_name, count(x) AS n, avg(x) AS mean_value,
           if(min(x) < max(x), avg(pow(gap, 3)) / pow(avg(gap * gap), 1.5), NULL) AS skew,
           if(min(x) < max(x), avg(pow(gap, 4)) / pow(avg(gap * gap), 2) - 3, NULL) AS excess_kurtosis
    FROM (
        SELECT method, unnest(['logerror', 'taxvaluedollarcnt', 'structuretaxvaluedollarcnt']) AS column_name
        FROM (SELECT unnest(['none', 'iqr', 'quantile']) AS method))
    LEFT JOIN cells USING (method, column_name) GROUP BY method, column_name)
SELECT method, column_name, n, 100 * n / nullif(max(n) OVER (), 0) AS percent_kept, mean_value, skew,
       excess_kurtosis, coalesce(abs(skew) <= 2 AND abs(excess_kurtosis) <= 7, false) AS shape_ok
FROM shapes
