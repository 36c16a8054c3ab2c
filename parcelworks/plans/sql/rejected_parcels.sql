SELECT * FROM (${parcel_outcomes}) WHERE reason IS NOT NULL
