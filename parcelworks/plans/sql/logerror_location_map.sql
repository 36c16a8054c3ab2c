SELECT lat_cell, lon_cell, lat_cell / 100 AS lat, lon_cell / 100 AS lon, count(*) AS num_homes,
       avg(abs(logerror)) AS mean_abs_logerror, max(abs(logerror)) AS max_abs_logerror
FROM (
    SELECT floor(latitude / 10000)::BIGINT AS lat_cell, floor(longitude / 10000)::BIGINT AS lon_cell, logerror
    FROM (${training_homes}))
GROUP BY lat_cell, lon_cell
