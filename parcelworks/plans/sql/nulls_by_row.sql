SELECT parcelid, num_cols_missing, 100 * num_cols_missing / num_columns AS percent_cols_missing,
       row_number() OVER (ORDER BY num_cols_missing DESC, parcelid) AS position
FROM (
    SELECT row_id AS parcelid, count(*) AS num_columns, count_if(is_missing)::BIGINT AS num_cols_missing
    FROM (
        UNPIVOT (SELECT parcelid AS row_id, COLUMNS(*) IS NULL FROM properties_2017)
        ON * EXCLUDE (row_id) INTO NAME name VALUE is_missing)
    GROUP BY row_id)
