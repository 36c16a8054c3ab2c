WITH measures AS (${roll_measures})
SELECT * FROM (${pairwise_correlations})
