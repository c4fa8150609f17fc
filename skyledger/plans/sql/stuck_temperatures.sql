-- uses: readings
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY wall)
              - row_number() OVER (PARTITION BY location_id, temperature ORDER BY wall) AS run
    FROM readings
)
SELECT location_id, min(raw_time) AS first_time, max(raw_time) AS last_time,
       count(*) AS readings, temperature
FROM numbered
GROUP BY location_id, temperature, run
HAVING count(*) >= 4 AND epoch(max(wall)) - epoch(min(wall)) >= 86400
