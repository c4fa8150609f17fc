WITH runs AS (
    SELECT epoch(TIMESTAMP '2025-05-15 08:00:00') + 43200 * unnest(range(122)) AS due
), served AS (
    SELECT DISTINCT location_id, due, true AS was_served
    FROM observations JOIN runs ON ingest_ts >= due AND ingest_ts < due + 900
), plan AS (
    SELECT location_id, due, was_served,
           count(was_served) OVER (PARTITION BY location_id ORDER BY due) AS streak
    FROM (SELECT location_id, due FROM locations, runs) LEFT JOIN served USING (location_id, due)
), streaks AS (
    SELECT location_id, count(was_served) AS served, count(*) - count(was_served) AS missed,
           max(due) FILTER (was_served) AS served_at
    FROM plan
    GROUP BY location_id, streak
)
SELECT location_id, sum(served)::BIGINT AS served, sum(missed)::BIGINT AS missed,
       max(missed) AS longest_miss, to_timestamp(max(served_at)) AS last_served_at
FROM streaks
GROUP BY ALL
