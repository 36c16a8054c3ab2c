WITH levels AS (
    SELECT DISTINCT name, level
    FROM (SELECT * FROM properties_2017 SEMI JOIN predictions_2017 USING (parcelid))
    UNPIVOT (level FOR name IN (propertycountylandusecode, propertyzoningdesc))),
indicators AS (
    SELECT *, row_number() OVER (ORDER BY name, level) - 1 AS number
    FROM (SELECT * FROM levels QUALIFY level > min(level) OVER (PARTITION BY name)))
SELECT parcelid, (SELECT count(*) FROM indicators) AS num_indicators,
       usecode.number AS usecode_position, zoning.number AS zoning_position
FROM properties_2017
LEFT JOIN indicators AS usecode
       ON usecode.name = 'propertycountylandusecode' AND usecode.level = propertycountylandusecode
LEFT JOIN indicators AS zoning ON zoning.name = 'propertyzoningdesc' AND zoning.level = propertyzoningdesc
