-- uses: readings
WITH frost_dates AS (
    SELECT location_id, obs_date, min(temperature) AS lowest,
           obs_date - row_number() OVER (PARTITION BY location_id ORDER BY obs_date)::INT AS spell
    FROM readings
    GROUP BY location_id, obs_date
    HAVING lowest < 0
)
SELECT location_id, min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(*)::INT AS frost_days, min(lowest) AS min_temperature,
       first(obs_date ORDER BY lowest, obs_date) AS coldest_date
FROM frost_dates
GROUP BY location_id, spell
HAVING count(*) >= 3
