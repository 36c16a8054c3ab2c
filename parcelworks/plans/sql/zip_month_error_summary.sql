WITH used AS (
    SELECT DISTINCT id, regionidzip, transactiondate[6:7]::BIGINT AS trx_month, logerror
    FROM (${sales_with_parcels})
    WHERE regexp_matches(transactiondate, '^2017-(0[1-9]|1[0-2])') AND logerror IS NOT NULL
        AND regionidzip < 100000)
SELECT regionidzip, trx_month, count(*) AS num_sales, avg(logerror) AS mean_logerror,
       avg(abs(logerror)) AS mean_abs_logerror, (SELECT avg(logerror) FROM used) AS overall_mean
FROM used GROUP BY regionidzip, trx_month
