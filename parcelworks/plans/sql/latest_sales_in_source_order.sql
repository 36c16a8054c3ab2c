SELECT parcelid, id, logerror, transactiondate, row_number() OVER (ORDER BY id) AS position
FROM (
    SELECT * FROM predictions_2017
    QUALIFY row_number() OVER (PARTITION BY parcelid ORDER BY transactiondate DESC NULLS LAST, id DESC) = 1)
