WITH sets AS MATERIALIZED (${split_analysis_sets}),
inputs AS (${set_measures}),
scaled AS (
    SELECT parcelid,
           (COLUMNS('_s$') - avg(if(fits, COLUMNS('_s$'), NULL)) OVER ())
           / coalesce(nullif(stddev_pop(if(fits, COLUMNS('_s$'), NULL)) OVER (), 0), 1)
    FROM inputs)
${scaled_sets}
