-- Every candidate, repaired, with the first check that it fails.
SELECT * REPLACE (rooms AS roomcnt),
       CASE WHEN missing_columns IS NULL THEN 'sparse_row'
            WHEN regionidzip IS NULL OR regionidzip >= 100000 THEN 'bad_zip'
            WHEN county IS NULL OR NOT list_has_all(fillable, missing_columns) THEN 'incomplete'
            WHEN rooms <= 0 THEN 'no_rooms' END AS fault
FROM (
    SELECT *,
           CASE fips WHEN 6037 THEN 'LA' WHEN 6059 THEN 'Orange' WHEN 6111 THEN 'Ventura' END AS county,
           if(roomcnt < bathroomcnt + bedroomcnt, bedroomcnt + round_even(bathroomcnt, 0), roomcnt) AS rooms
    FROM (${filled_candidates})
    LEFT JOIN (${prune_single_unit_properties}) USING (parcelid))
