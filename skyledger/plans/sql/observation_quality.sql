-- uses: timed_observations
SELECT location_id,
       coalesce(location_id IN (SELECT location_id FROM locations), false) AS listed,
       count(*) AS records,
       count(*) - count(DISTINCT (ingest_ts, temperature, weathercode, is_day, raw_time)) AS repeats,
       count(*) FILTER (ingest_ts IS NULL AND temperature IS NULL AND weathercode IS NULL
                        AND is_day IS NULL AND raw_time IS NULL) AS blank,
       count(*) FILTER ((temperature BETWEEN -90 AND 60) IS NOT TRUE) AS bad_temperature,
       count(*) FILTER (condition_group IS NULL) AS bad_code,
       count(*) FILTER ((is_day IN (0, 1)) IS NOT TRUE) AS bad_is_day,
       count(*) FILTER (wall IS NULL) AS bad_time,
       count(*) FILTER (wall IS NOT NULL AND
           (ingest_ts - (epoch(wall) + 3 * 3600) BETWEEN 0 AND 3600) IS NOT TRUE) AS clock_mismatch
FROM timed_observations LEFT JOIN weather_codes USING (weathercode)
GROUP BY location_id
