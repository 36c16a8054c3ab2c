SELECT parcel.*, sale.id AS transaction_id, sale.logerror, sale.transactiondate
FROM (${described_roll}) AS parcel
JOIN predictions_2017 AS sale USING (parcelid)
WHERE starts_with(sale.transactiondate, '2017')
