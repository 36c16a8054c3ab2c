SELECT parcelid, latitude, longitude, transaction_id, logerror, transactiondate FROM (${acquire_properties})
