-- uses: upsert_readings
SELECT location_id, raw_time[:10]::DATE AS obs_date, count(*) AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature
FROM upsert_readings
GROUP BY ALL
