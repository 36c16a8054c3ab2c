-- Gives each row of `points` (name, x, bins) its bin among the values of the same name.
SELECT *, least(floor((x - low) * bins / (high - low)), bins - 1)::INTEGER AS bin
FROM (
    SELECT *, min(x) OVER same - if(min(x) OVER same = max(x) OVER same, 0.5, 0) AS low,
           max(x) OVER same + if(min(x) OVER same = max(x) OVER same, 0.5, 0) AS high
    FROM points WINDOW same AS (PARTITION BY name))
