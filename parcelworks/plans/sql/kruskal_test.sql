WITH groupings AS (
    UNPIVOT (
        SELECT logerror AS y,
               COLUMNS(['fips', 'heatingorsystemtypeid', 'regionidzip', 'propertyzoningdesc'])::VARCHAR
        FROM (${sales_with_parcels}))
    ON * EXCLUDE (y) INTO NAME variable VALUE level)
SELECT variable AS group_column, coalesce(num_groups, 0) AS num_groups, coalesce(n, 0) AS n, h_statistic,
       p_value
FROM (SELECT unnest(['fips', 'heatingorsystemtypeid', 'regionidzip', 'propertyzoningdesc']) AS variable)
LEFT JOIN (${kruskal_wallis}) USING (variable)
