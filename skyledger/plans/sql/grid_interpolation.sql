-- uses: readings, places
WITH parallels AS (
    SELECT *, (round(lat * 4) + unnest(range(-2, 3))) / 4 AS node_lat FROM places
), nodes AS (
    SELECT *, (round(lon * 4) + unnest(range(-9, 10)) + 2160) % 1440 / 4 - 180 AS node_lon
    FROM parallels
    WHERE abs(node_lat) <= 80
), distances AS (
    SELECT *, round(2 * 6371000 * asin(sqrt(pow(sin(radians(lat - node_lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(node_lat)) * pow(sin(radians(lon - node_lon) / 2), 2)
    ))) AS metres
    FROM nodes
), means AS (
    SELECT location_id, obs_date, avg(temperature) AS mean FROM readings GROUP BY ALL
)
SELECT obs_date, node_lat, node_lon, count(*) AS sources,
       sum(mean / pow(greatest(metres, 1000), 2)) / sum(1 / pow(greatest(metres, 1000), 2))
           AS temperature
FROM means JOIN distances USING (location_id)
WHERE metres <= 30000
GROUP BY ALL
