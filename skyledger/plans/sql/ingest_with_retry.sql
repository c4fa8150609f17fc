-- uses: judged_replies
WITH attempts AS (
    SELECT *, outcome IN ('bad_shape', 'missing_field') AS crashed
    FROM judged_replies
    QUALIFY row_number() OVER (PARTITION BY location_id, run_at, attempt ORDER BY response_id) = 1
)
SELECT used.location_id, used.run_at, used.attempt, used.response_id, used.outcome,
       CASE WHEN used.outcome = 'ok' THEN 'published'
            WHEN used.crashed THEN 'failed' ELSE 'skipped' END AS state
FROM attempts opening JOIN attempts used USING (location_id, run_at)
WHERE opening.attempt = 1 AND (used.attempt = 1 OR (used.attempt = 2 AND opening.crashed))
QUALIFY row_number() OVER (PARTITION BY used.location_id, used.run_at ORDER BY used.attempt DESC) = 1
