SELECT * EXCLUDE (place, n),
       CASE WHEN place <= ceil(n / 5) THEN 'test'
            WHEN place <= ceil(n / 5) + ceil((n - ceil(n / 5)) / 4) THEN 'validate'
            ELSE 'train' END AS split
FROM (
    SELECT *, row_number() OVER (ORDER BY md5('42:' || parcelid), parcelid) AS place, count(*) OVER () AS n
    FROM (${trim_outliers_quantile}))
