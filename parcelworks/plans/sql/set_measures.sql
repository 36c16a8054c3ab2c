-- The numbers and flags of `sets` under their scaled names; `fits` marks the train rows.
SELECT parcelid, split = 'train' AS fits,
       COLUMNS(lambda c: NOT regexp_matches(c, '(parcelid|county|desc|date|split)$'))::DOUBLE AS "\0_s"
FROM sets
