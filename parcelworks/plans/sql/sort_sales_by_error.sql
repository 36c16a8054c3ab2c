SELECT row_number() OVER (ORDER BY abs(logerror) NULLS LAST, id) AS position, *, abs(logerror) AS abs_logerror
FROM predictions_2017
