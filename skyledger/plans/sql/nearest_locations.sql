-- uses: ranked_neighbours
SELECT location_id, ranking, neighbour_id, distance_m FROM ranked_neighbours WHERE ranking <= 3
