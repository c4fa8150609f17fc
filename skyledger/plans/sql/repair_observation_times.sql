-- uses: timed_observations
WITH guessed AS (
    SELECT *, date_trunc('minute', CASE
        WHEN regexp_full_match(raw_time, '\d{10}')
            THEN make_timestamp((raw_time::BIGINT - 3 * 3600) * 1000000)
        WHEN regexp_full_match(raw_time, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?(Z|[-+]\d\d:\d\d)')
            THEN make_timestamp(epoch_us(try_strptime(replace(raw_time, 'Z', '+00:00'),
                     ['%Y-%m-%dT%H:%M%z', '%Y-%m-%dT%H:%M:%S%z']))) - INTERVAL 3 HOUR
        WHEN regexp_matches(raw_time, '(\d{4}-\d\d-\d\d[T\s]|\d\d/\d\d/\d{4}, )\d\d:\d\d')
            THEN try_strptime(raw_time, [
                '%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S',
                '%d/%m/%Y, %H:%M', '{"local":"%Y-%m-%dT%H:%M"}'])
        END) AS guess
    FROM timed_observations
    WHERE (ingest_ts - (epoch(wall) + 3 * 3600) BETWEEN 0 AND 3600) IS NOT TRUE
)
SELECT * EXCLUDE (wall, guess),
       [clock FOR clock IN [ingest_ts, ingest_ts / 1000]
        IF clock - (epoch(guess) + 3 * 3600) BETWEEN 0 AND 3600][1] AS fixed_ingest_ts,
       strftime(guess, '%Y-%m-%dT%H:%M') AS fixed_time
FROM guessed
WHERE fixed_ingest_ts IS NOT NULL
