-- uses: weather_records
SELECT DISTINCT location_id, wall::DATE AS obs_date, condition_group, latitude, longitude
FROM weather_records JOIN weather_codes USING (weathercode) LEFT JOIN locations USING (location_id)
WHERE location_id IS NOT NULL AND wall IS NOT NULL AND severity >= 3
