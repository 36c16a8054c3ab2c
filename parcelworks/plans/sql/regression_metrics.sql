SELECT fips, count(*) AS n, round_even(sqrt(avg(miss * miss)), 2) AS rmse,
       round_even(if(min(y) = max(y), (avg(miss * miss) = 0)::DOUBLE, 1 - avg(miss * miss) / var_pop(y)), 4)
           AS r2
FROM (SELECT fips, taxvaluedollarcnt AS y, y - y * exp(logerror) AS miss FROM (${sales_with_parcels}))
WHERE miss IS NOT NULL
GROUP BY fips
