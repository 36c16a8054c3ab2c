SELECT * REPLACE (
    nullif(propertycountylandusecode, '') AS propertycountylandusecode,
    nullif(propertyzoningdesc, '') AS propertyzoningdesc,
    nullif(airconditioningdesc, '') AS airconditioningdesc,
    nullif(architecturalstyledesc, '') AS architecturalstyledesc,
    nullif(buildingclassdesc, '') AS buildingclassdesc,
    nullif(heatingorsystemdesc, '') AS heatingorsystemdesc,
    nullif(propertylandusedesc, '') AS propertylandusedesc,
    nullif(storydesc, '') AS storydesc,
    nullif(typeconstructiondesc, '') AS typeconstructiondesc)
FROM (${joined_extract})
