-- Scales the columns of `inputs` that end in _s to their range in the rows where `fits` holds.
SELECT COLUMNS(lambda c: c <> 'fits' AND NOT suffix(c, '_s')),
       (COLUMNS('_s$') - min(if(fits, COLUMNS('_s$'), NULL)) OVER ())
       / coalesce(nullif(max(if(fits, COLUMNS('_s$'), NULL)) OVER ()
                         - min(if(fits, COLUMNS('_s$'), NULL)) OVER (), 0), 1)
FROM inputs
