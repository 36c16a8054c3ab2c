WITH observations AS (
    SELECT DISTINCT id, regionidzip AS level, logerror AS y FROM (${sales_with_parcels})
    WHERE regionidzip < 100000 AND logerror IS NOT NULL)
SELECT level AS regionidzip, n AS zip_count, mean AS le_mean, overall_mean, t AS t_test_t, p AS t_test_p
FROM (${group_t_tests})
