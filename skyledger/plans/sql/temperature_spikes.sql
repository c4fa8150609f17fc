-- uses: readings
WITH steps AS (
    SELECT location_id, raw_time, temperature,
           lag(temperature) OVER history AS previous_temperature,
           lead(temperature) OVER history AS next_temperature,
           (epoch(wall) - epoch(lag(wall) OVER history)) / 3600 AS hours_before,
           (epoch(lead(wall) OVER history) - epoch(wall)) / 3600 AS hours_after
    FROM readings
    WINDOW history AS (PARTITION BY location_id ORDER BY wall)
)
SELECT * EXCLUDE (hours_before, hours_after)
FROM steps
WHERE hours_before <= 12 AND hours_after <= 12
  AND (temperature > previous_temperature) = (temperature > next_temperature)
  AND round(abs(temperature - previous_temperature), 2) > round(8 + hours_before, 2)
  AND round(abs(temperature - next_temperature), 2) > round(8 + hours_after, 2)
