WITH sets AS MATERIALIZED (${split_analysis_sets}),
inputs AS (${set_measures}),
scaled AS (${range_scaled})
${scaled_sets}
