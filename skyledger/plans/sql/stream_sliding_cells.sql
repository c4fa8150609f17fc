-- uses: weather_records, places
WITH windows AS (
    SELECT *, (floor((epoch(wall) + 3 * 3600) / 7200) - unnest([0, 1, 2])) * 7200 AS opening
    FROM weather_records JOIN places USING (location_id)
    WHERE wall IS NOT NULL AND temperature BETWEEN -90 AND 60
)
SELECT cell_lat, cell_lon, to_timestamp(opening) AS window_start, count(*) AS records,
       avg(temperature) AS mean_temperature, min(temperature) AS min_temperature
FROM windows
GROUP BY ALL
