-- uses: readings
SELECT location_id, obs_date, count(*) AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature,
       first(raw_time ORDER BY temperature DESC, wall) AS warmest_time,
       avg(temperature) FILTER (is_day = 1) AS day_mean,
       avg(temperature) FILTER (is_day = 0) AS night_mean
FROM readings
GROUP BY ALL
