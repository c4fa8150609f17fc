-- uses: judged_replies
SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date,
       count(*) AS attempts,
       count(status_code) AS answered,
       count(*) FILTER (status_code = 200) AS status_200,
       count(document) AS valid_json,
       count(members) AS with_weather,
       count(*) FILTER (outcome = 'ok') AS with_all_keys,
       count(*) FILTER (
           outcome = 'ok' AND try_cast(members['temperature'] AS DOUBLE) BETWEEN -90 AND 60
           AND strftime(try_strptime(members['time'], '"%Y-%m-%dT%H:%M"'), '"%Y-%m-%dT%H:%M"')
               = members['time']) AS usable
FROM judged_replies
GROUP BY ALL
