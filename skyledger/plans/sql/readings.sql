-- uses: timed_observations
SELECT *, wall::DATE AS obs_date
FROM timed_observations
WHERE location_id IS NOT NULL AND isfinite(ingest_ts) AND wall IS NOT NULL
  AND temperature BETWEEN -90 AND 60
QUALIFY row_number() OVER (PARTITION BY location_id, raw_time
                           ORDER BY ingest_ts DESC, temperature DESC, is_day DESC NULLS LAST) = 1
