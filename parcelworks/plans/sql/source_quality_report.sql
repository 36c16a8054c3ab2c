WITH sales AS (
    SELECT *, min(id) OVER same_day < max(id) OVER same_day AS shares_day
    FROM predictions_2017 WINDOW same_day AS (PARTITION BY parcelid, transactiondate)),
sale_faults AS (
    SELECT count(*) AS num_checked,
           count(*) - count(DISTINCT id) AS repeated_sale,
           count(*) FILTER (parcelid NOT IN (SELECT parcelid FROM properties_2017)) AS unknown_parcel,
           count(*) FILTER (NOT coalesce(
               length(transactiondate) = 10 AND try_cast(transactiondate AS DATE)::VARCHAR = transactiondate,
               false)) AS bad_date,
           count(transactiondate) FILTER (shares_day) AS same_day_sale
    FROM sales),
roll_faults AS (
    SELECT count(*) AS num_checked,
           count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS no_location,
           count(*) FILTER (regionidzip IS NULL OR regionidzip >= 100000) AS bad_zip,
           count(*) FILTER (fips IS NULL OR fips NOT IN (6037, 6059, 6111)) AS bad_county,
           count(*) FILTER (roomcnt < bathroomcnt + bedroomcnt) AS too_few_rooms,
           count(parcel.airconditioningtypeid) - count(a.airconditioningtypeid)
               AS unknown_airconditioningtype,
           count(parcel.architecturalstyletypeid) - count(b.architecturalstyletypeid)
               AS unknown_architecturalstyletype,
           count(parcel.buildingclasstypeid) - count(c.buildingclasstypeid) AS unknown_buildingclasstype,
           count(parcel.heatingorsystemtypeid) - count(d.heatingorsystemtypeid)
               AS unknown_heatingorsystemtype,
           count(parcel.propertylandusetypeid) - count(e.propertylandusetypeid)
               AS unknown_propertylandusetype,
           count(parcel.storytypeid) - count(f.storytypeid) AS unknown_storytype,
           count(parcel.typeconstructiontypeid) - count(g.typeconstructiontypeid)
               AS unknown_typeconstructiontype
    FROM properties_2017 AS parcel
    LEFT JOIN airconditioningtype AS a USING (airconditioningtypeid)
    LEFT JOIN architecturalstyletype AS b USING (architecturalstyletypeid)
    LEFT JOIN buildingclasstype AS c USING (buildingclasstypeid)
    LEFT JOIN heatingorsystemtype AS d USING (heatingorsystemtypeid)
    LEFT JOIN propertylandusetype AS e USING (propertylandusetypeid)
    LEFT JOIN storytype AS f USING (storytypeid)
    LEFT JOIN typeconstructiontype AS g USING (typeconstructiontypeid))
SELECT check_name, num_checked, num_failed
FROM (
    UNPIVOT (SELECT * FROM sale_faults UNION ALL BY NAME SELECT * FROM roll_faults)
    ON * EXCLUDE (num_checked) INTO NAME check_name VALUE num_failed)
