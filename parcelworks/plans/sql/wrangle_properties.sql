SELECT parcelid, yearbuilt, 2017 - yearbuilt AS age, 2017 - yearbuilt > 29 AS old_home,
       bathroomcnt, bedroomcnt, roomcnt, garagecarcnt, garagecarcnt > 0 AS has_garage,
       calculatedfinishedsquarefeet, latitude, longitude, county,
       trunc(regionidzip)::BIGINT AS regionidzip, rtb_full[5:11]::DOUBLE AS rtb_tract,
       propertylandusedesc, airconditioningdesc, heatingorsystemdesc,
       taxvaluedollarcnt, structuretaxvaluedollarcnt, landtaxvaluedollarcnt, taxamount, logerror,
       try_cast(regexp_extract(transactiondate[6:7], '[0-9]{2}') AS BIGINT) AS trx_month,
       transactiondate[6:] AS trx_date, transactiondate
FROM (${screened_homes})
WHERE fault IS NULL
