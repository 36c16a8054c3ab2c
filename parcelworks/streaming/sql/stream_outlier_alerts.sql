WITH sales AS (SELECT DISTINCT * FROM predictions_2017),
quartiles AS (
    SELECT quantile_cont(logerror, 0.25) AS q1, quantile_cont(logerror, 0.75) AS q3
    FROM sales WHERE starts_with(transactiondate, '2016'))
SELECT id, parcelid, logerror, transactiondate,
       if(logerror < low, 'low', 'high') AS side, if(logerror < low, low, high) AS fence
FROM (
    SELECT *, (SELECT q1 - 1.5 * (q3 - q1) FROM quartiles) AS low,
           (SELECT q3 + 1.5 * (q3 - q1) FROM quartiles) AS high
    FROM sales WHERE starts_with(transactiondate, '2017'))
WHERE logerror < low OR logerror > high
