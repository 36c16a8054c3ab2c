WITH inputs AS (${measures_to_scale})
${quartile_scaled}
