-- uses: archived_records
SELECT topic, timestamp, temperature, weathercode, is_day, raw_time FROM archived_records
