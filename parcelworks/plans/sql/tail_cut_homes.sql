-- Every wrangled home with the first of the three tail cuts that drops it.
WITH homes AS MATERIALIZED (${wrangle_properties}),
first_cut AS (
    SELECT * FROM homes
    WHERE logerror > (SELECT quantile_cont(logerror, 0.005) FROM homes)
      AND logerror < (SELECT quantile_cont(logerror, 0.99) FROM homes)),
second_cut AS (
    SELECT * FROM first_cut
    WHERE taxvaluedollarcnt < (SELECT quantile_cont(taxvaluedollarcnt, 0.98) FROM first_cut)),
third_cut AS (
    SELECT * FROM second_cut
    WHERE structuretaxvaluedollarcnt
        < (SELECT quantile_cont(structuretaxvaluedollarcnt, 0.9965) FROM second_cut))
SELECT *, CASE WHEN parcelid NOT IN (SELECT parcelid FROM first_cut) THEN 'logerror_tail'
               WHEN parcelid NOT IN (SELECT parcelid FROM second_cut) THEN 'value_tail'
               WHEN parcelid NOT IN (SELECT parcelid FROM third_cut) THEN 'structure_tail' END AS tail
FROM homes
