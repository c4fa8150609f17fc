-- uses: readings, ranked_neighbours
SELECT own.location_id, own.raw_time, own.temperature, count(*)::INT AS neighbours,
       median(other.temperature) AS neighbour_median
FROM readings own
JOIN ranked_neighbours near ON near.location_id = own.location_id
JOIN readings other ON other.location_id = near.neighbour_id AND other.raw_time = own.raw_time
WHERE near.ranking <= 8 AND near.distance_m <= 25000
GROUP BY ALL
HAVING count(*) >= 3 AND round(abs(own.temperature - median(other.temperature)), 2) > 8
