SELECT * EXCLUDE (tail) FROM (${tail_cut_homes}) WHERE tail IS NULL
