-- uses: timed_observations
SELECT location_id, to_timestamp(epoch(wall) + 3 * 3600) AS observed_at,
       count(*) OVER reading AS records,
       count(DISTINCT ingest_ts) OVER reading AS polls,
       min(ingest_ts) OVER reading AS first_ingest_ts,
       max(ingest_ts) OVER reading AS last_ingest_ts,
       temperature, weathercode, is_day,
       count(DISTINCT temperature) OVER reading > 1 AS revised
FROM timed_observations
WHERE location_id IS NOT NULL AND isfinite(ingest_ts) AND wall IS NOT NULL
WINDOW reading AS (PARTITION BY location_id, raw_time)
QUALIFY row_number() OVER (
    PARTITION BY location_id, raw_time
    ORDER BY ingest_ts DESC, temperature DESC NULLS LAST, weathercode DESC NULLS LAST,
             is_day DESC NULLS LAST) = 1
