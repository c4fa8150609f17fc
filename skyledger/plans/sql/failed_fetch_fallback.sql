-- uses: judged_replies
WITH good AS (
    SELECT *
    FROM judged_replies
    WHERE outcome = 'ok'
    QUALIFY row_number() OVER (PARTITION BY location_id, fetched_at ORDER BY response_id DESC) = 1
), matched AS (
    SELECT failed.response_id, good.response_id AS fallback_id,
           (epoch_us(failed.fetched_at) - epoch_us(good.fetched_at)) / 1e6 AS age_seconds,
           try_cast(good.members['temperature'] AS DOUBLE) AS temperature
    FROM judged_replies failed
    ASOF JOIN good ON failed.location_id = good.location_id AND failed.fetched_at >= good.fetched_at
)
SELECT response_id, location_id, fallback_id, age_seconds, temperature
FROM judged_replies LEFT JOIN (SELECT * FROM matched WHERE age_seconds <= 86400) USING (response_id)
WHERE outcome <> 'ok'
