-- uses: archived_records
SELECT timestamp, temperature, weathercode, is_day, raw_time
FROM archived_records
WHERE topic = 'weather_data'
