-- Each message with the members of the JSON object that it begins with; the last duplicate wins.
WITH pieces AS (
    SELECT *, string_split(try(decode(msg_value)), '}') AS piece FROM messages
), documents AS (
    SELECT * EXCLUDE (piece),
           list_filter([array_to_string(piece[:n], '}') || '}' FOR n IN range(1, len(piece))],
                       lambda text: json_valid(text))[1] AS document
    FROM pieces
), last_members AS (
    SELECT topic, msg_partition, msg_offset, e.key, arg_max(e.value::VARCHAR, e.id) AS value
    FROM documents, json_each(document) e
    GROUP BY ALL
), maps AS (
    SELECT topic, msg_partition, msg_offset, map_from_entries(list((key, value))) AS members
    FROM last_members
    GROUP BY ALL
)
SELECT * FROM documents LEFT JOIN maps USING (topic, msg_partition, msg_offset)
