-- Prunes `judged`, whose columns other than row_id and column_share all count.
WITH cells AS (
    UNPIVOT (SELECT row_id, column_share, COLUMNS(* EXCLUDE (row_id, column_share)) IS NOT NULL FROM judged)
    ON * EXCLUDE (row_id, column_share) INTO NAME column_name VALUE is_filled),
kept AS (
    SELECT column_name FROM cells GROUP BY column_name, column_share
    HAVING count_if(is_filled) >= round_even((column_share * count(*))::DOUBLE, 0))
SELECT row_id AS parcelid, count(*)::INTEGER AS num_columns,
       coalesce(list(column_name ORDER BY column_name) FILTER (NOT is_filled), []) AS missing_columns
FROM cells JOIN kept USING (column_name)
GROUP BY row_id
HAVING count_if(is_filled) >= round_even((0.75 * count(*))::DOUBLE, 0)
