WITH points AS (SELECT 'value' AS name, taxvaluedollarcnt AS x, 200 AS bins FROM (${training_homes}))
SELECT bin, bin_low, bin_high, num_rows AS num_homes FROM (${histograms})
