-- uses: judged_replies
WITH hours AS (
    SELECT to_timestamp(floor(epoch_us(run_at) / 3.6e9) * 3600) AS run_hour, outcome,
           count(*) AS attempts, count(*) FILTER (attempt > 1) AS retries,
           count(DISTINCT location_id) AS locations,
           list_sort(list((epoch_us(fetched_at) - epoch_us(run_at)) / 1e6)) AS durations
    FROM judged_replies
    GROUP BY ALL
)
SELECT run_hour, outcome, attempts, retries, locations,
       attempts / sum(attempts) OVER (PARTITION BY run_hour) AS share,
       durations[(95 * attempts + 99) // 100] AS p95_seconds
FROM hours
