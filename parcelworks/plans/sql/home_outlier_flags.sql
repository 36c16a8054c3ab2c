WITH homes AS MATERIALIZED (${wrangle_properties}),
numbers AS (
    SELECT parcelid,
           COLUMNS(lambda c: NOT regexp_matches(c, '(parcelid|old_home|has_garage|county|desc|date)$'))
               AS "\0_outliers"
    FROM homes),
flags AS (
    SELECT parcelid,
           (COLUMNS('_outliers$') NOT BETWEEN
               quantile_cont(COLUMNS('_outliers$'), 0.25) OVER () - 1.5 * (
                   quantile_cont(COLUMNS('_outliers$'), 0.75) OVER ()
                   - quantile_cont(COLUMNS('_outliers$'), 0.25) OVER ())
           AND quantile_cont(COLUMNS('_outliers$'), 0.75) OVER () + 1.5 * (
                   quantile_cont(COLUMNS('_outliers$'), 0.75) OVER ()
                   - quantile_cont(COLUMNS('_outliers$'), 0.25) OVER ())) IS TRUE
    FROM numbers)
SELECT * FROM homes JOIN flags USING (parcelid)
