WITH sets AS MATERIALIZED (SELECT split, taxvaluedollarcnt AS y FROM (${split_analysis_sets})),
scored AS (SELECT *, (SELECT avg(y) FROM sets WHERE split = 'train') AS baseline_value FROM sets)
SELECT split, count(*) AS n, baseline_value, sqrt(avg(pow(y - baseline_value, 2))) AS rmse,
       CASE WHEN min(y) = max(y) THEN (rmse = 0)::DOUBLE
            WHEN split = 'train' THEN 0
            ELSE 1 - rmse * rmse / var_pop(y) END AS r2
FROM scored WHERE split <> 'test' GROUP BY split, baseline_value
