-- uses: readings
WITH dates AS (
    SELECT location_id, obs_date, (min(temperature) + max(temperature)) / 2 AS midpoint
    FROM readings
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT location_id, obs_date,
       greatest(18 - midpoint, 0) AS heating, greatest(midpoint - 10, 0) AS growing,
       sum(heating) OVER history AS heating_to_date, sum(growing) OVER history AS growing_to_date
FROM dates
WINDOW history AS (PARTITION BY location_id ORDER BY obs_date)
