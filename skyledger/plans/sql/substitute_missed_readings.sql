-- uses: readings, ranked_neighbours
WITH served AS (
    SELECT *, lead(wall) OVER (PARTITION BY location_id ORDER BY wall) AS next_wall
    FROM readings
    WHERE raw_time[12:] IN ('05:00', '17:00')
), missed AS (
    SELECT location_id, unnest(range(wall + INTERVAL 12 HOUR, next_wall, INTERVAL 12 HOUR)) AS due
    FROM served
    WHERE next_wall <= wall + INTERVAL 7 DAY
), shifts AS (
    SELECT near.location_id, near.neighbour_id, avg(own.temperature - donor.temperature) AS shift
    FROM ranked_neighbours near
    JOIN served own ON own.location_id = near.location_id
    LEFT JOIN served donor ON donor.location_id = near.neighbour_id AND donor.wall = own.wall
    WHERE near.ranking <= 3
    GROUP BY ALL
)
SELECT missed.location_id, strftime(due, '%Y-%m-%dT%H:%M') AS raw_time,
       avg(donor.temperature + shift) AS temperature, count(donor.temperature + shift) AS donors,
       CASE WHEN count(neighbour_id) = 0 THEN 'no_neighbour'
            WHEN count(shift) = 0 THEN 'no_shared_run'
            WHEN donors = 0 THEN 'neighbours_silent' END AS reason
FROM missed
LEFT JOIN shifts ON shifts.location_id = missed.location_id
LEFT JOIN served donor ON donor.location_id = shifts.neighbour_id AND donor.wall = missed.due
GROUP BY missed.location_id, due
