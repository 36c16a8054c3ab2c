WITH numbers AS (
    SELECT COLUMNS(lambda c: NOT regexp_matches(c, '(desc|code|date)$'))::DOUBLE
    FROM (${acquire_properties})),
points AS (SELECT *, 20 AS bins FROM (UNPIVOT numbers ON * INTO NAME name VALUE x))
SELECT * FROM (${histograms})
