-- uses: weather_records
SELECT DISTINCT response_id, msg_partition, msg_offset, r.location_id,
       epoch_us(appended_at) - epoch_us(fetched_at) AS delay_us
FROM responses r
JOIN weather_records m ON m.location_id = r.location_id
                      AND try_cast(round(m.timestamp * 1e6) AS BIGINT) = epoch_us(fetched_at)
WHERE status_code = 200 AND abs(delay_us) <= 10000000
