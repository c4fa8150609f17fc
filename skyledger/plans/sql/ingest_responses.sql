-- uses: judged_replies
SELECT location_id,
       epoch_us(fetched_at) / 1e6 AS timestamp,
       try_cast(members['temperature'] AS DOUBLE) AS temperature,
       try_cast(regexp_extract(members['weathercode'], '^-?[0-9]+$') AS INT) AS weathercode,
       try_cast(regexp_extract(members['is_day'], '^-?[0-9]+$') AS INT) AS is_day,
       json_extract_string(members['time'], '$') AS raw_time
FROM judged_replies
WHERE outcome = 'ok'
