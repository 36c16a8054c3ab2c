-- The acquired single-unit homes, without the columns that no analysis uses.
SELECT * EXCLUDE (
    id, transaction_id, regionidcity, regionidcounty, finishedsquarefeet12, lotsizesquarefeet,
    censustractandblock, regionidneighborhood, propertyzoningdesc, assessmentyear,
    propertycountylandusecode, buildingqualitytypeid, calculatedbathnbr, unitcnt, garagetotalsqft)
FROM (${acquire_properties})
WHERE coalesce(unitcnt, 1) = 1
  AND propertylandusetypeid IN (31, 260, 261, 263, 264, 265, 266, 267, 275)
