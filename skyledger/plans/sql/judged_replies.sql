-- Each reply once, with the members of its current_weather and its outcome.
WITH replies AS (
    SELECT DISTINCT *, if(status_code = 200 AND json_valid(body), body, NULL) AS document
    FROM responses
), currents AS (
    SELECT response_id, arg_max(e.value::VARCHAR, e.id) AS current
    FROM replies, json_each(document) e
    WHERE e.key = 'current_weather'
    GROUP BY ALL
), last_members AS (
    SELECT response_id, e.key, arg_max(e.value::VARCHAR, e.id) AS value
    FROM currents, json_each(current) e
    WHERE current LIKE '{%'
    GROUP BY ALL
), maps AS (
    SELECT response_id, map_from_entries(list((key, value))) AS members
    FROM last_members
    GROUP BY ALL
)
SELECT *,
       CASE WHEN status_code IS NULL THEN 'network_error'
            WHEN status_code <> 200 THEN 'http_error'
            WHEN document IS NULL THEN 'invalid_json'
            WHEN json_type(document) <> 'OBJECT' THEN 'bad_shape'
            WHEN current IS NULL OR current IN ('null', 'false', '""', '[]', '{}')
                 OR try_cast(current AS DOUBLE) = 0 THEN 'no_current_weather'
            WHEN current NOT LIKE '{%' THEN 'bad_shape'
            WHEN NOT list_has_all(map_keys(members), ['temperature', 'weathercode', 'is_day', 'time'])
                 THEN 'missing_field'
            ELSE 'ok' END AS outcome
FROM replies LEFT JOIN currents USING (response_id) LEFT JOIN maps USING (response_id)
