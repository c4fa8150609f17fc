-- uses: places
WITH passing AS (
    SELECT *, min(location_id) OVER (PARTITION BY lat, lon) AS canonical_id FROM places
)
SELECT location_id,
       CASE WHEN coalesce(latitude, '') = '' OR coalesce(longitude, '') = '' THEN 'missing'
            WHEN NOT regexp_full_match(latitude, '-?[0-9]+(\.[0-9]+)?')
                 OR NOT regexp_full_match(longitude, '-?[0-9]+(\.[0-9]+)?') THEN 'malformed'
            WHEN canonical_id IS NULL THEN 'out_of_range'
            WHEN canonical_id < location_id THEN 'duplicate'
            ELSE 'ok' END AS status,
       lat, lon, canonical_id
FROM locations LEFT JOIN passing USING (location_id)
