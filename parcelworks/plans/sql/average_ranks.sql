SELECT id, logerror,
       if(logerror IS NULL, NULL,
          rank() OVER (ORDER BY logerror NULLS LAST) + (count(*) OVER (PARTITION BY logerror) - 1) / 2)
              AS avg_rank
FROM predictions_2017
