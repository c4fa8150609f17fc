-- uses: weather_records
WITH steps AS (
    SELECT *, epoch_us(appended_at)
              - epoch_us(lag(appended_at) OVER (PARTITION BY location_id ORDER BY appended_at)) AS gap
    FROM weather_records
    WHERE location_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap >= 13 * 3.6e9)
                  OVER (PARTITION BY location_id ORDER BY appended_at) AS stretch
    FROM steps
)
SELECT location_id, min(appended_at) AS first_at, max(appended_at) AS last_at, count(*) AS records
FROM numbered
GROUP BY location_id, stretch
