-- uses: weather_records
SELECT location_id, raw_time, temperature, weathercode, is_day,
       count(*) OVER (PARTITION BY location_id) AS messages_seen
FROM weather_records
WHERE location_id IS NOT NULL AND wall IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location_id
    ORDER BY wall DESC, appended_at DESC, msg_partition DESC, msg_offset DESC) = 1
