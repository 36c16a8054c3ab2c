WITH points AS (SELECT airconditioningdesc, 'logerror' AS name, logerror AS x, 20 AS bins
    FROM (${training_homes}))
SELECT airconditioningdesc, bin AS logerror_bin, count(*) AS num_homes,
       count(*) / sum(count(*)) OVER (PARTITION BY airconditioningdesc) AS share
FROM (${binned_values})
GROUP BY airconditioningdesc, bin
