SELECT location_id, lat, lon, floor(lat)::INT AS cell_lat, floor(lon)::INT AS cell_lon
FROM (SELECT *, try_cast(latitude AS DOUBLE) AS lat, try_cast(longitude AS DOUBLE) AS lon
      FROM locations)
WHERE regexp_full_match(latitude, '-?[0-9]+(\.[0-9]+)?') AND abs(lat) <= 90
  AND regexp_full_match(longitude, '-?[0-9]+(\.[0-9]+)?') AND abs(lon) <= 180
