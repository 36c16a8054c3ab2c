SELECT sale.*, parcel.* EXCLUDE (parcelid, id)
FROM predictions_2017 AS sale JOIN properties_2017 AS parcel USING (parcelid)
