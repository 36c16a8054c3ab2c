WITH observations AS MATERIALIZED (SELECT regionidzip AS level, logerror AS y FROM (${training_homes}))
SELECT level AS zipcode, n AS zip_count, mean AS le_mean, overall_mean, t AS t_test_t, p AS t_test_p
FROM (${group_t_tests})
