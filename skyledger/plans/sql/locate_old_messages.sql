-- uses: weather_records, ingest_responses
SELECT msg_partition, msg_offset,
       if(count(DISTINCT r.location_id) = 1, min(r.location_id), NULL) AS location_id,
       CASE count(DISTINCT r.location_id) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'located'
            ELSE 'ambiguous' END AS state
FROM (SELECT * FROM weather_records WHERE location_id IS NULL AND timestamp IS NOT NULL) m
LEFT JOIN ingest_responses r
  ON round(m.timestamp * 1e6) = round(r.timestamp * 1e6)
 AND m.temperature IS NOT DISTINCT FROM r.temperature AND m.raw_time IS NOT DISTINCT FROM r.raw_time
GROUP BY msg_partition, msg_offset
