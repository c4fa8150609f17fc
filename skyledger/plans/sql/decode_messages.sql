-- uses: message_members, strict_records
-- DuckDB reads neither single quotes nor invalid UTF-8, and only the last of duplicate keys is seen
-- here. Messages that are sloppy in those ways are tested case by case.
WITH special AS (
    SELECT topic, msg_partition, msg_offset,
           [try_cast(regexp_extract(members[name], '^"(NaN|[-+]?Infinity|[-+]INF)"$', 1) AS DOUBLE)
            FOR name IN ['timestamp', 'temperature']] AS quoted
    FROM message_members
)
SELECT topic, msg_partition, msg_offset, appended_at,
       coalesce(timestamp, quoted[1]) AS timestamp, coalesce(temperature, quoted[2]) AS temperature,
       weathercode, is_day, raw_time, location_id
FROM strict_records JOIN special USING (topic, msg_partition, msg_offset)
