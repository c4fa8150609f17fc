SELECT ingest_ts AS timestamp, temperature, weathercode, is_day, raw_time, location_id,
       'timestamp,temperature,weathercode,is_day,raw_time,location_id' AS json_keys
FROM observations
