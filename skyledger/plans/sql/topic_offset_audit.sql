WITH marked AS (
    SELECT *, coalesce(octet_length(msg_value), 0) AS size,
           msg_offset - lag(msg_offset) OVER (PARTITION BY topic, msg_partition
                                              ORDER BY msg_offset) - 1 AS skipped,
           row_number() OVER (PARTITION BY topic, msg_value
                              ORDER BY appended_at, msg_partition, msg_offset) AS copy_number
    FROM messages
)
SELECT topic, msg_partition, count(*) AS records,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (skipped > 0) AS holes,
       sum(size)::BIGINT AS value_bytes,
       count(*) FILTER (size > 0 AND copy_number > 1) AS resent
FROM marked
GROUP BY ALL
