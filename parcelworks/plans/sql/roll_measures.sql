-- The floating-point columns of the roll.
SELECT * EXCLUDE (
    id, airconditioningtypeid, architecturalstyletypeid, buildingclasstypeid, fips, heatingorsystemtypeid,
    propertycountylandusecode, propertylandusetypeid, propertyzoningdesc, storytypeid, typeconstructiontypeid)
FROM properties_2017
