-- A histogram for each name of `points` (name, x, bins).
WITH binned AS (${binned_values}),
every_bin AS (SELECT *, unnest(range(bins))::INTEGER AS bin
    FROM (SELECT DISTINCT name, low, high, bins FROM binned)),
counts AS (SELECT name, bin, count(*) AS size FROM binned GROUP BY name, bin)
SELECT name AS column_name, bin, low + bin * (high - low) / bins AS bin_low,
       low + (bin + 1) * (high - low) / bins AS bin_high, coalesce(size, 0) AS num_rows
FROM every_bin LEFT JOIN counts USING (name, bin)
