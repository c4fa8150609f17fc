-- uses: weather_records
SELECT to_timestamp(epoch(date_trunc('hour', wall)) + 3 * 3600) AS window_start,
       coalesce(condition_group, 'unknown') AS condition_group, count(*) AS records,
       min(temperature) FILTER (temperature BETWEEN -90 AND 60) AS min_temperature,
       max(temperature) FILTER (temperature BETWEEN -90 AND 60) AS max_temperature,
       avg(temperature) FILTER (temperature BETWEEN -90 AND 60) AS mean_temperature
FROM weather_records LEFT JOIN weather_codes USING (weathercode)
WHERE wall IS NOT NULL
GROUP BY 1, 2
