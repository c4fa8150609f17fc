-- uses: archived_records
SELECT location_id, timestamp AS ingest_ts, temperature, weathercode, is_day, raw_time
FROM archived_records
WHERE topic = 'weather_data'
EXCEPT ALL
SELECT location_id, ingest_ts, temperature, weathercode, is_day, raw_time FROM observations
