SELECT regionidzip, count(*) AS n,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
       if(min(x) < max(x), if(min(y) = max(y), 1, regr_r2(y, x)), NULL) AS r2
FROM (SELECT regionidzip, calculatedfinishedsquarefeet AS x, taxvaluedollarcnt AS y FROM properties_2017)
WHERE regionidzip < 100000 AND x IS NOT NULL AND y IS NOT NULL
GROUP BY regionidzip
