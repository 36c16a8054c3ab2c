WITH measures AS (${roll_measures}),
outliers AS (
    SELECT parcelid, list(column_name) AS names
    FROM (UNPIVOT measures ON * EXCLUDE (parcelid) INTO NAME column_name VALUE x)
    JOIN (${outlier_fences}) USING (column_name)
    WHERE x < lower_fence OR x > upper_fence GROUP BY parcelid)
SELECT parcelid,
       coalesce(list_contains(names, alias(COLUMNS(* EXCLUDE (parcelid, names)))), false) AS "\0_outliers"
FROM (SELECT * FROM measures LEFT JOIN outliers USING (parcelid))
