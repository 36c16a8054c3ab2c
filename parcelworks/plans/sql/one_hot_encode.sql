WITH cells AS (
    SELECT parcelid, name, level,
           list_position(['county', 'propertylandusedesc', 'airconditioningdesc', 'heatingorsystemdesc',
                          'trx_date', 'transactiondate'], name) AS place
    FROM (${wrangle_properties})
    UNPIVOT (level FOR name IN (COLUMNS('(county|desc|date)$')))),
numbered AS MATERIALIZED (SELECT *, (dense_rank() OVER (ORDER BY place, level) - 1)::INTEGER AS number
    FROM cells)
SELECT parcelid, (SELECT max(number) + 1 FROM numbered) AS num_indicators,
       list(name || '_' || level ORDER BY place) AS hot_names, list(number ORDER BY place) AS hot_positions
FROM numbered GROUP BY parcelid
