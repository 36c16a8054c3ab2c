-- Correlates all ordered pairs of the columns of `measures`, other than parcelid.
WITH cells AS (UNPIVOT measures ON * EXCLUDE (parcelid) INTO NAME name VALUE x),
names AS (
    SELECT list(name) AS names
    FROM (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (parcelid))) FROM measures) ON *)),
matrix AS (
    SELECT column_name, unnest(names) AS other_column
    FROM (SELECT unnest(names) AS column_name, names FROM names)),
found AS (
    SELECT a.name AS column_name, b.name AS other_column, count(*) AS n,
           if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS r
    FROM cells AS a JOIN cells AS b USING (parcelid) GROUP BY a.name, b.name)
SELECT column_name, other_column, coalesce(n, 0) AS n, r
FROM matrix LEFT JOIN found USING (column_name, other_column)
