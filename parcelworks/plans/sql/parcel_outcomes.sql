-- Every parcel with the first step that drops it, or null.
SELECT parcelid,
       CASE WHEN parcelid NOT IN (SELECT parcelid FROM predictions_2017
           WHERE starts_with(transactiondate, '2017'))
                THEN 'no_sale'
            WHEN parcel.latitude IS NULL THEN 'no_latitude'
            WHEN screened.parcelid IS NULL THEN 'not_single_unit'
            ELSE coalesce(fault, tail) END AS reason
FROM properties_2017 AS parcel
LEFT JOIN (${screened_homes}) AS screened USING (parcelid)
LEFT JOIN (${tail_cut_homes}) USING (parcelid)
