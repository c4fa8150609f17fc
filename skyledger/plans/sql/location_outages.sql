-- uses: judged_replies
WITH numbered AS (
    SELECT *, count(*) FILTER (outcome = 'ok') OVER history AS successes,
           row_number() OVER history AS place, lead(fetched_at) OVER history AS next_at
    FROM judged_replies
    WINDOW history AS (PARTITION BY location_id ORDER BY fetched_at, response_id)
)
SELECT location_id, arg_min(response_id, place) AS first_response_id,
       min(fetched_at) AS started_at, max(fetched_at) AS last_failed_at, count(*) AS failures,
       count(*) FILTER (status_code IS NULL) AS network_errors,
       arg_max_null(next_at, place) AS recovered_at
FROM numbered
WHERE outcome <> 'ok'
GROUP BY location_id, successes
HAVING count(*) >= 3
