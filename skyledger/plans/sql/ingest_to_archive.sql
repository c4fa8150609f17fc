-- uses: ingest_responses
SELECT timestamp, temperature, weathercode, is_day,
       nullif(regexp_replace(raw_time, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS raw_time,
       location_id
FROM ingest_responses
