-- A t-test per level of `observations` (level, y) against the mean of all of them.
SELECT level, n, mean, overall_mean, t, ${student_two_tails} AS p
FROM (
    SELECT *, n - 1 AS degrees, (mean - overall_mean) / (deviation / sqrt(n)) AS t
    FROM (
        SELECT level, count(*) AS n, avg(y) AS mean, (SELECT avg(y) FROM observations) AS overall_mean,
               if(min(y) < max(y), stddev_samp(y), NULL) AS deviation
        FROM observations WHERE level IS NOT NULL GROUP BY level))
