-- The candidates with their gaps filled. `fillable` names the columns that have no gap left.
SELECT * REPLACE (
    coalesce(fullbathcnt, round_even(bathroomcnt, 0) - 1) AS fullbathcnt,
    coalesce(garagecarcnt, 0) AS garagecarcnt,
    coalesce(airconditioningtypeid, 5) AS airconditioningtypeid,
    coalesce(airconditioningdesc, 'None') AS airconditioningdesc,
    coalesce(heatingorsystemtypeid, 24) AS heatingorsystemtypeid,
    coalesce(heatingorsystemdesc, 'Yes') AS heatingorsystemdesc,
    coalesce(structuretaxvaluedollarcnt, taxvaluedollarcnt - landtaxvaluedollarcnt)
        AS structuretaxvaluedollarcnt),
    ['fullbathcnt', 'garagecarcnt', 'airconditioningtypeid', 'airconditioningdesc',
     'heatingorsystemtypeid', 'heatingorsystemdesc', 'structuretaxvaluedollarcnt'] AS fillable,
    rpad(rawcensustractandblock::VARCHAR,
         greatest(18, length(rawcensustractandblock::VARCHAR))::INTEGER, '0') AS rtb_full
FROM (${single_unit_candidates})
