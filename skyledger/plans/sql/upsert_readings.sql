-- uses: timed_observations, weather_records
WITH versions AS (
    SELECT location_id, raw_time, wall, ingest_ts, temperature, weathercode, is_day, true AS loaded
    FROM timed_observations
    UNION ALL
    SELECT location_id, raw_time, wall, timestamp, temperature, weathercode, is_day, false
    FROM weather_records
)
SELECT location_id, raw_time, ingest_ts, temperature, weathercode, is_day,
       CASE WHEN loaded THEN 'kept'
            WHEN bool_or(loaded) OVER (PARTITION BY location_id, raw_time) THEN 'updated'
            ELSE 'inserted' END AS change_kind
FROM versions
WHERE location_id IS NOT NULL AND isfinite(ingest_ts) AND wall IS NOT NULL
  AND temperature BETWEEN -90 AND 60
QUALIFY row_number() OVER (
    PARTITION BY location_id, raw_time
    ORDER BY ingest_ts DESC, temperature DESC, weathercode DESC NULLS LAST,
             is_day DESC NULLS LAST, loaded DESC) = 1
