-- uses: timed_observations
WITH dated AS (
    SELECT location_id, wall::DATE AS obs_date,
           if(temperature BETWEEN -90 AND 60, temperature, NULL) AS degrees
    FROM timed_observations
)
SELECT location_id, obs_date, if(obs_date < DATE '2025-06-15', 'summary', 'raw') AS tier,
       count(*) AS records, count(degrees) AS measured, min(degrees) AS min_temperature,
       max(degrees) AS max_temperature, avg(degrees) AS mean_temperature
FROM dated
GROUP BY ALL
