WITH homes AS MATERIALIZED (${wrangle_properties}),
measures AS (
    SELECT parcelid, name, x FROM homes
    UNPIVOT (x FOR name IN (
        roomcnt, logerror, structuretaxvaluedollarcnt, landtaxvaluedollarcnt,
        calculatedfinishedsquarefeet, taxamount, bathroomcnt, yearbuilt, taxvaluedollarcnt,
        bedroomcnt, garagecarcnt))),
quartiles AS (
    SELECT name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM measures GROUP BY name),
reasons AS (
    SELECT parcelid,
           coalesce(list(name ORDER BY name) FILTER (x < q1 - 1.5 * (q3 - q1)), []) AS low_measures,
           coalesce(list(name ORDER BY name) FILTER (x > q3 + 1.5 * (q3 - q1)), []) AS high_measures
    FROM measures JOIN quartiles USING (name)
    GROUP BY parcelid)
SELECT * FROM homes JOIN reasons USING (parcelid)
WHERE len(low_measures) + len(high_measures) > 0
