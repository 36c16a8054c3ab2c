WITH counts AS (
    UNPIVOT (SELECT count(*) AS num_rows, count(COLUMNS(*)) FROM properties_2017)
    ON * EXCLUDE (num_rows) INTO NAME column_name VALUE filled)
SELECT column_name, position, num_rows - filled AS num_rows_missing,
       100 * (num_rows - filled) / nullif(num_rows, 0) AS percent_rows_missing
FROM counts
JOIN (SELECT column_name, (row_number() OVER ())::INTEGER AS position FROM (DESCRIBE properties_2017))
USING (column_name)
