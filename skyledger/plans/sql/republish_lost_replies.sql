-- uses: publish_loss_audit, ingest_responses
WITH lost AS (
    SELECT responses.location_id, epoch_us(fetched_at) / 1e6 AS timestamp
    FROM publish_loss_audit JOIN responses USING (response_id)
    WHERE state = 'missing'
      AND fetched_at >= (SELECT min(appended_at) FROM messages WHERE topic = 'weather_data')
)
SELECT timestamp, temperature, weathercode, is_day, raw_time, location_id
FROM ingest_responses SEMI JOIN lost USING (location_id, timestamp)
