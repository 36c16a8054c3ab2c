WITH judged AS (
    SELECT parcelid AS row_id, 0.3 AS column_share, * EXCLUDE (parcelid, fullbathcnt)
    FROM (${single_unit_candidates}))
SELECT * FROM (${gaps_after_pruning})
