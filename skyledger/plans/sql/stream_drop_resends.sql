-- uses: weather_records
SELECT timestamp, temperature, weathercode, is_day, raw_time, location_id FROM weather_records
EXCEPT
SELECT NULL, NULL, NULL, NULL, NULL, NULL
