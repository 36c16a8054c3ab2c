WITH flagged AS (SELECT logerror AS y, old_home, has_garage FROM (${training_homes}))
SELECT * FROM (${mann_whitney})
