-- uses: readings, places
SELECT ['cell_month', 'cell', 'month', 'all'][grouping(cell_lat, obs_month) + 1] AS grain,
       cell_lat, cell_lon, obs_month, count(*) AS readings, count(DISTINCT location_id) AS locations,
       avg(temperature) AS mean_temperature, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, stddev_samp(temperature) AS stddev_temperature
FROM (SELECT *, raw_time[:7] AS obs_month FROM readings) JOIN places USING (location_id)
GROUP BY GROUPING SETS ((cell_lat, cell_lon, obs_month), (cell_lat, cell_lon), (obs_month), ())
HAVING count(*) > 0
