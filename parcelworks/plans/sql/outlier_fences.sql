WITH measures AS (SELECT * EXCLUDE (parcelid) FROM (${roll_measures})),
cells AS (UNPIVOT measures ON * INTO NAME column_name VALUE x),
fences AS (
    SELECT column_name, count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM measures) ON * INTO NAME column_name VALUE filled)
    LEFT JOIN cells USING (column_name) GROUP BY column_name)
SELECT fences.*, count(x) FILTER (x < lower_fence) AS num_low, count(x) FILTER (x > upper_fence) AS num_high
FROM fences LEFT JOIN cells USING (column_name)
GROUP BY ALL
