-- uses: places
SELECT a.location_id, b.location_id AS neighbour_id,
       round(2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(a.lat - b.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)
       ))))::BIGINT AS distance_m,
       row_number() OVER (PARTITION BY a.location_id
                          ORDER BY distance_m, b.location_id)::INT AS ranking
FROM places a JOIN places b ON a.location_id <> b.location_id
