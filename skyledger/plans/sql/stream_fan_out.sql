-- uses: archive_topic, weather_records
SELECT 'archive' AS sink, * FROM archive_topic
UNION ALL
SELECT 'mirror', timestamp, temperature, weathercode, is_day, raw_time FROM weather_records
