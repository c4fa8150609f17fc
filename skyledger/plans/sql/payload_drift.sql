-- uses: judged_replies
WITH used AS (
    SELECT fetched_at, members, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date,
           count(*) OVER (PARTITION BY fetch_date) AS total
    FROM judged_replies
    WHERE current LIKE '{%'
), fields AS (
    SELECT *, unnest(map_keys(members)) AS field_name, unnest(map_values(members)) AS value FROM used
)
SELECT fetch_date, field_name,
       CASE WHEN coalesce(value, 'null') = 'null' THEN 'null'
            WHEN value IN ('true', 'false') THEN 'boolean'
            WHEN value LIKE '"%' THEN 'string'
            WHEN value LIKE '[%' THEN 'array'
            WHEN value LIKE '{%' THEN 'object'
            WHEN regexp_full_match(value, '-?[0-9]+') THEN 'integer' ELSE 'float' END AS json_type,
       count(*) AS replies, count(*) / any_value(total) AS share, min(fetched_at) AS first_seen_at
FROM fields
GROUP BY ALL
