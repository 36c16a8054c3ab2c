-- Puts the columns of `scaled` in the places of those of `sets`.
SELECT parcelid, yearbuilt_s, age_s, old_home_s, bathroomcnt_s, bedroomcnt_s, roomcnt_s,
       garagecarcnt_s, has_garage_s, calculatedfinishedsquarefeet_s, latitude_s, longitude_s, county,
       regionidzip_s, rtb_tract_s, propertylandusedesc, airconditioningdesc, heatingorsystemdesc,
       taxvaluedollarcnt_s, structuretaxvaluedollarcnt_s, landtaxvaluedollarcnt_s, taxamount_s,
       logerror_s, trx_month_s, trx_date, transactiondate, split
FROM sets JOIN scaled USING (parcelid)
