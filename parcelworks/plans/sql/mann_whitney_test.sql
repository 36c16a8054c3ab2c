WITH flagged AS (
    SELECT logerror AS y, coalesce(2017 - yearbuilt > 29, false) AS old_home,
           coalesce(garagecarcnt > 0, false) AS has_garage
    FROM (${sales_with_parcels}))
SELECT * FROM (${mann_whitney})
