WITH judged AS (SELECT parcelid AS row_id, 0.3 AS column_share, * FROM (${single_unit_candidates}))
SELECT parcelid, yearbuilt, bathroomcnt, fullbathcnt, bedroomcnt, roomcnt, garagecarcnt,
       calculatedfinishedsquarefeet, latitude, longitude, fips, regionidzip, rawcensustractandblock,
       propertylandusetypeid, propertylandusedesc, airconditioningtypeid, airconditioningdesc,
       heatingorsystemtypeid, heatingorsystemdesc, taxvaluedollarcnt, structuretaxvaluedollarcnt,
       landtaxvaluedollarcnt, taxamount, logerror, transactiondate,
       rtb_full, rtb_full[5:11] AS rtb_tract, rtb_full[12:15] AS rtb_block, rtb_full[16:] AS rtb_extra
FROM (${filled_candidates})
JOIN (${gaps_after_pruning}) USING (parcelid)
WHERE list_has_all(fillable, missing_columns)
