WITH homes AS MATERIALIZED (${wrangle_properties}),
measures AS (
    SELECT parcelid, name, x FROM homes
    UNPIVOT (x FOR name IN (
        roomcnt, logerror, structuretaxvaluedollarcnt, landtaxvaluedollarcnt,
        calculatedfinishedsquarefeet, taxamount, bathroomcnt, yearbuilt, taxvaluedollarcnt,
        bedroomcnt, garagecarcnt))),
quartiles AS (
    SELECT name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM measures GROUP BY name)
SELECT * FROM homes
WHERE parcelid NOT IN (
    SELECT parcelid FROM measures JOIN quartiles USING (name)
    WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))
