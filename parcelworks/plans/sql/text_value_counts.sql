WITH texts AS (SELECT COLUMNS('(desc|code)$') FROM (${described_roll}))
${value_counts}
