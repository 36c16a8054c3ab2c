WITH points AS (
    SELECT *, 20 AS bins
    FROM (
        UNPIVOT (SELECT COLUMNS(* EXCLUDE (propertycountylandusecode, propertyzoningdesc))::DOUBLE
            FROM properties_2017)
        ON * INTO NAME name VALUE x))
SELECT * FROM (${histograms})
