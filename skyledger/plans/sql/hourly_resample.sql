-- uses: readings
WITH steps AS (
    SELECT *, lead(wall) OVER history AS next_wall, lead(temperature) OVER history AS next_temperature
    FROM readings
    WINDOW history AS (PARTITION BY location_id ORDER BY wall)
), hours AS (
    SELECT *, unnest(range(date_trunc('hour', wall) + INTERVAL 1 HOUR, next_wall, INTERVAL 1 HOUR)) AS at_hour
    FROM steps
    WHERE epoch(next_wall) - epoch(wall) <= 12 * 3600
)
SELECT location_id, raw_time AS local_hour, temperature, false AS interpolated
FROM readings
WHERE minute(wall) = 0
UNION ALL
SELECT location_id, strftime(at_hour, '%Y-%m-%dT%H:%M'),
       temperature + (next_temperature - temperature)
           * ((epoch(at_hour) - epoch(wall)) / (epoch(next_wall) - epoch(wall))),
       true
FROM hours
