-- uses: readings
SELECT own.location_id, own.raw_time, own.temperature, count(*) AS baseline_count,
       avg(past.temperature) AS baseline_mean,
       (own.temperature - baseline_mean) / greatest(0.5, stddev_samp(past.temperature)) AS score
FROM readings own
JOIN readings past ON past.location_id = own.location_id AND hour(past.wall) = hour(own.wall)
                  AND own.obs_date - past.obs_date BETWEEN 1 AND 14
GROUP BY own.location_id, own.raw_time, own.temperature
HAVING baseline_count >= 7 AND round(abs(score), 6) > 3
