-- uses: weather_records
SELECT msg_partition, msg_offset,
       CASE WHEN isfinite(timestamp) IS NOT TRUE THEN 'no_clock'
            WHEN epoch_us(appended_at) / 1e6 - timestamp < -60 THEN 'future'
            WHEN epoch_us(appended_at) / 1e6 - timestamp > 600 THEN 'late'
            ELSE 'on_time' END AS route,
       location_id
FROM weather_records
