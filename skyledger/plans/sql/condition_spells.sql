-- uses: timed_observations
WITH conditions AS (
    SELECT *
    FROM timed_observations JOIN weather_codes USING (weathercode)
    WHERE location_id IS NOT NULL AND isfinite(ingest_ts) AND wall IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, raw_time
                               ORDER BY ingest_ts DESC, weathercode DESC) = 1
), steps AS (
    SELECT *,
           (lag(condition_group) OVER history = condition_group
            AND epoch(wall) - epoch(lag(wall) OVER history) <= 13 * 3600) IS NOT TRUE AS opens,
           if(epoch(lead(wall) OVER history) - epoch(wall) <= 13 * 3600,
              lead(condition_group) OVER history, NULL) AS upcoming
    FROM conditions
    WINDOW history AS (PARTITION BY location_id ORDER BY wall)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY location_id ORDER BY wall) AS spell FROM steps
)
SELECT location_id, min(raw_time) AS first_time, max(raw_time) AS last_time, condition_group,
       count(*) AS readings, max(severity) AS max_severity, arg_max_null(upcoming, wall) AS next_group
FROM numbered
GROUP BY location_id, spell, condition_group
