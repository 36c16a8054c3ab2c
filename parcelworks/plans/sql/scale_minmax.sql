WITH inputs AS (${measures_to_scale})
${range_scaled}
