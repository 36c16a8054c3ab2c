WITH train AS MATERIALIZED (${training_homes}),
groupings AS (SELECT 'county' AS variable, county AS level, taxvaluedollarcnt AS y FROM train),
test AS (${kruskal_wallis})
SELECT county, floor(latitude / 10000)::BIGINT AS lat_cell, floor(longitude / 10000)::BIGINT AS lon_cell,
       count(*) AS num_homes, avg(taxvaluedollarcnt) AS mean_value,
       (SELECT h_statistic FROM test) AS h_statistic, (SELECT p_value FROM test) AS p_value
FROM train GROUP BY county, lat_cell, lon_cell
