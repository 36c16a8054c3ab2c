-- Scales the columns of `inputs` that end in _s by their quartiles in the rows where `fits` holds.
SELECT parcelid,
       (COLUMNS('_s$') - quantile_cont(if(fits, COLUMNS('_s$'), NULL), 0.5) OVER ())
       / coalesce(nullif(quantile_cont(if(fits, COLUMNS('_s$'), NULL), 0.75) OVER ()
                         - quantile_cont(if(fits, COLUMNS('_s$'), NULL), 0.25) OVER (), 0), 1)
FROM inputs
