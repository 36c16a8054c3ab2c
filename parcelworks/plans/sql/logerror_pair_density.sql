WITH points AS (
    SELECT parcelid, name, x, 20 AS bins FROM (${training_homes})
    UNPIVOT (x FOR name IN (logerror, taxvaluedollarcnt, yearbuilt, calculatedfinishedsquarefeet))),
binned AS MATERIALIZED (${binned_values})
SELECT measure.name AS variable, measure.bin AS variable_bin, error.bin AS logerror_bin, count(*) AS num_homes
FROM binned AS measure JOIN binned AS error USING (parcelid)
WHERE measure.name <> 'logerror' AND error.name = 'logerror'
GROUP BY ALL
