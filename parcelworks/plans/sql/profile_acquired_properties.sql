WITH acquired AS MATERIALIZED (${acquire_properties}),
filled AS (
    UNPIVOT (SELECT count(*) AS num_rows, count(COLUMNS(*)) FROM acquired)
    ON * EXCLUDE (num_rows) INTO NAME column_name VALUE num_filled),
numbers AS (
    UNPIVOT (SELECT COLUMNS(lambda c: NOT regexp_matches(c, '(desc|code|date)$'))::DOUBLE FROM acquired)
    ON * INTO NAME column_name VALUE x),
summaries AS (
    SELECT column_name, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value,
           quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM numbers GROUP BY column_name)
SELECT column_name, if(regexp_matches(column_name, '(desc|code|date)$'), 'text', 'number') AS kind,
       num_rows, (count(*) OVER ())::INTEGER AS num_columns, num_filled,
       num_rows - num_filled AS num_rows_missing,
       100 * (num_rows - num_filled) / nullif(num_rows, 0) AS percent_rows_missing,
       summaries.* EXCLUDE (column_name)
FROM filled LEFT JOIN summaries USING (column_name)
