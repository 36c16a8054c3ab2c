WITH latest AS (
    SELECT o_custkey, o_totalprice AS y FROM orders
    WHERE year(o_orderdate) = 1997 AND o_custkey IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate DESC, o_orderkey DESC) = 1),
priced AS (SELECT * FROM latest WHERE isfinite(y)),
observations AS (
    SELECT n_name AS level, y
    FROM priced LEFT JOIN customer ON c_custkey = o_custkey LEFT JOIN nation ON n_nationkey = c_nationkey
    WHERE y > (SELECT quantile_cont(y, 0.005) FROM priced)
        AND y < (SELECT quantile_cont(y, 0.99) FROM priced))
SELECT level AS n_name, n AS num_orders, mean AS mean_price, overall_mean, t AS t_test_t, p AS t_test_p
FROM (${group_t_tests})
