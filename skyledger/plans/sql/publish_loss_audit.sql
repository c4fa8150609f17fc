-- uses: judged_replies, weather_records
SELECT r.response_id, r.location_id, count(m.msg_offset) AS copies,
       CASE WHEN copies = 1 THEN 'published'
            WHEN copies > 1 THEN 'duplicated'
            WHEN r.fetched_at <= (SELECT max(appended_at) FROM weather_records) THEN 'missing'
            ELSE 'pending' END AS state
FROM judged_replies r
LEFT JOIN weather_records m
  ON try_cast(round(m.timestamp * 1e6) AS BIGINT) = epoch_us(r.fetched_at)
 AND coalesce(m.location_id, r.location_id) = r.location_id
WHERE r.outcome = 'ok'
GROUP BY r.response_id, r.location_id, r.fetched_at
