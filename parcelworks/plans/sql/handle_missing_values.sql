WITH judged AS (SELECT parcelid AS row_id, 0.5 AS column_share, * EXCLUDE (id) FROM properties_2017)
SELECT * FROM (${gaps_after_pruning})
