-- A Kruskal–Wallis test per variable of `groupings` (variable, level, y).
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY variable, y) AS ties,
           rank() OVER (PARTITION BY variable ORDER BY y) + (ties - 1) / 2 AS place
    FROM groupings WHERE level IS NOT NULL AND y IS NOT NULL),
levels AS (
    SELECT variable, count(*) AS size, sum(place) AS places, sum(ties * ties - 1) AS tied
    FROM ranked GROUP BY variable, level),
tests AS (
    SELECT variable, count(*) AS num_groups, sum(size)::BIGINT AS n,
           if(num_groups > 1 AND sum(tied) < pow(n, 3) - n,
              greatest(12 / n / (n + 1) * sum(places * places / size) - 3 * (n + 1), 0)
                  / (1 - sum(tied) / (pow(n, 3) - n)),
              NULL) AS h
    FROM levels GROUP BY variable)
-- The chi-squared tail is a finite sum, plus a normal tail if the degrees of freedom are odd.
SELECT variable, num_groups, n, h AS h_statistic,
       CASE WHEN h = 0 THEN 1 WHEN h > 0 THEN
           coalesce(list_sum([exp(j / 2 * ln(h / 2) - h / 2 - lgamma(j / 2 + 1))
                              FOR j IN range(num_groups - 3, -1, -2)]), 0)
           + if(num_groups & 1 = 0, ${normal_two_tails}, 0) END AS p_value
FROM (SELECT *, sqrt(h) AS z FROM tests)
