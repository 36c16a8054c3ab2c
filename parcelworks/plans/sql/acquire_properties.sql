SELECT * FROM (${cached_extract})
WHERE latitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY parcelid ORDER BY transactiondate DESC, transaction_id DESC) = 1
