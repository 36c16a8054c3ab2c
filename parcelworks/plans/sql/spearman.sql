-- A two-sided Spearman test per variable of `pairs` (variable, x, y).
WITH ranked AS (
    SELECT variable,
           rank() OVER (PARTITION BY variable ORDER BY x) + count(*) OVER (PARTITION BY variable, x) / 2
               AS rx,
           rank() OVER (PARTITION BY variable ORDER BY y) + count(*) OVER (PARTITION BY variable, y) / 2 AS ry
    FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL),
tests AS (
    SELECT variable, count(*) AS n,
           if(n > 2 AND min(rx) < max(rx) AND min(ry) < max(ry), corr(rx, ry), NULL) AS r
    FROM ranked GROUP BY variable)
SELECT variable, n, r, if(abs(r) > 1 - 1e-15, 0, ${student_two_tails}) AS p_value
FROM (SELECT *, n - 2 AS degrees, r * sqrt(abs(degrees / (1 - r * r))) AS t FROM tests)
