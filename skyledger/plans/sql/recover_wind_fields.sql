-- uses: judged_replies
SELECT response_id, location_id,
       try_cast(members['temperature'] AS DOUBLE) AS temperature,
       try_cast(members['windspeed'] AS DOUBLE) AS windspeed,
       try_cast(members['winddirection'] AS DOUBLE) AS winddirection,
       (SELECT try_cast(arg_max(e.value::VARCHAR, e.id) AS DOUBLE)
        FROM json_each(members['gusts']) e WHERE e.key = 'peak') AS gust_peak
FROM judged_replies
WHERE outcome = 'ok'
