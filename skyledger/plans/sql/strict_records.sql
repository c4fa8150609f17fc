-- uses: message_members
SELECT topic, msg_partition, msg_offset, appended_at,
       try_cast(members['timestamp'] AS DOUBLE) AS timestamp,
       try_cast(members['temperature'] AS DOUBLE) AS temperature,
       try_cast(regexp_extract(members['weathercode'], '^-?[0-9]+$') AS INT) AS weathercode,
       try_cast(regexp_extract(members['is_day'], '^-?[0-9]+$') AS INT) AS is_day,
       json_extract_string(members['raw_time'], '$') AS raw_time,
       try_cast(regexp_extract(members['location_id'], '^-?[0-9]+$') AS BIGINT) AS location_id
FROM message_members
