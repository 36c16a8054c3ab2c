SELECT parcelid, id AS transaction_id, logerror, transactiondate
FROM predictions_2017
WHERE starts_with(transactiondate, '2017')
QUALIFY row_number() OVER (PARTITION BY parcelid ORDER BY transactiondate DESC, id DESC) = 1
