-- uses: readings
WITH entries AS (
    SELECT obs_date, location_id, unnest(['warmest', 'coldest']) AS kind,
           unnest([max(temperature), min(temperature)]) AS temperature
    FROM readings
    GROUP BY obs_date, location_id
)
SELECT obs_date, kind,
       row_number() OVER (PARTITION BY obs_date, kind ORDER BY
           if(kind = 'warmest', -temperature, temperature), location_id)::INT AS ranking,
       location_id, temperature
FROM entries
QUALIFY ranking <= 10
