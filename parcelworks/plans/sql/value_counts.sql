-- Counts and ranks the values of every column of `texts`.
SELECT column_name, value, count(*) AS num_rows,
       rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC) AS frequency_rank
FROM texts
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, value
