WITH inputs AS (
    SELECT split = 'train' AS fits, parcelid, split, taxvaluedollarcnt AS prop_value,
           bathroomcnt AS baths_s, bedroomcnt AS beds_s, roomcnt AS rooms_s,
           calculatedfinishedsquarefeet AS area_s, latitude AS latitude_s, longitude AS longitude_s,
           (county = 'LA')::DOUBLE AS la_s, (county = 'Ventura')::DOUBLE AS ventura_s, age AS age_s
    FROM (${split_analysis_sets}))
${range_scaled}
