WITH texts AS (SELECT COLUMNS('(desc|code|date)$') FROM (${acquire_properties}))
${value_counts}
