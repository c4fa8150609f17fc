-- uses: message_members
WITH checked AS (
    SELECT *, coalesce(octet_length(msg_value), 0) AS value_bytes,
           ['timestamp', 'temperature', 'weathercode', 'is_day', 'raw_time'] AS fields,
           [f FOR f IN fields IF map_contains(members, f) IS NOT TRUE][1] AS lacking,
           [f FOR f IN fields IF members[f] <> 'null' AND CASE
                WHEN f = 'raw_time' THEN members[f] NOT LIKE '"%'
                WHEN f IN ('timestamp', 'temperature') THEN try_cast(members[f] AS DOUBLE) IS NULL
                ELSE try_cast(regexp_extract(members[f], '^-?[0-9]+$') AS INT) IS NULL END
           ][1] AS mistyped
    FROM message_members
    WHERE topic = 'weather_data'
)
SELECT msg_partition, msg_offset,
       CASE WHEN value_bytes = 0 THEN 'empty'
            WHEN document IS NULL THEN 'unreadable'
            WHEN lacking IS NOT NULL THEN 'missing_field'
            WHEN mistyped IS NOT NULL THEN 'wrong_type' END AS reason,
       if(document IS NULL, NULL, coalesce(lacking, mistyped)) AS field_name,
       value_bytes
FROM checked
WHERE reason IS NOT NULL
