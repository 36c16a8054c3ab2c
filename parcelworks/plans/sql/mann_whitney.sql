-- Mann–Whitney tests of `flagged` (y, old_home, has_garage).
WITH tallies AS (
    SELECT flag, y, count(*) FILTER (holds) AS ones, unnest(['all', 'rest']) AS against,
           unnest([count(*), count(*) FILTER (NOT holds)]) AS twos
    FROM flagged UNPIVOT (holds FOR flag IN (old_home, has_garage))
    WHERE y IS NOT NULL GROUP BY flag, y),
samples AS (
    SELECT flag, against, sum(ones)::BIGINT AS n1, sum(twos)::BIGINT AS n2,
           sum(pow(ones + twos, 3) - ones - twos) AS tied,
           if(n1 > 0 AND n2 > 0 AND count(*) > 1, sum(ones * (twos_so_far - twos / 2)), NULL) AS u
    FROM (SELECT *, sum(twos) OVER (PARTITION BY flag, against ORDER BY y) AS twos_so_far FROM tallies)
    GROUP BY flag, against),
questions AS (
    SELECT *, unnest(['two-sided', 'less', 'greater']) AS alternative
    FROM (SELECT *, unnest(['all', 'rest']) AS against
        FROM (SELECT unnest(['old_home', 'has_garage']) AS flag))),
scores AS (
    SELECT *,
           (CASE alternative WHEN 'greater' THEN u WHEN 'less' THEN n1 * n2 - u
               ELSE greatest(u, n1 * n2 - u) END
            - n1 * n2 / 2 - 0.5) / sqrt(n1 * n2 / 12 * (n1 + n2 + 1 - tied / (n1 + n2) / (n1 + n2 - 1))) AS z
    FROM questions LEFT JOIN samples USING (flag, against))
SELECT flag, against, alternative, coalesce(n1, 0) AS n1, coalesce(n2, 0) AS n2, u AS u_statistic,
       CASE WHEN alternative = 'two-sided' THEN if(z < 0, 1, tails)
            ELSE if(z < 0, 1 - tails / 2, tails / 2) END AS p_value
FROM (SELECT *, ${normal_two_tails} AS tails FROM scores)
