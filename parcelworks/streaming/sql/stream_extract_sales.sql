SELECT DISTINCT * FROM (${joined_extract})
