-- Ten measures of the roll under their scaled names; `fits` marks the sold parcels.
SELECT parcelid IN (SELECT parcelid FROM predictions_2017) AS fits, parcelid,
       COLUMNS(* EXCLUDE (parcelid)) AS "\0_s"
FROM (
    SELECT parcelid, bathroomcnt, bedroomcnt, roomcnt, unitcnt, calculatedfinishedsquarefeet,
           yearbuilt, latitude, longitude, taxvaluedollarcnt, taxamount
    FROM properties_2017)
