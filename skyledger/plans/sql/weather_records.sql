-- uses: strict_records
SELECT *, if(strftime(try_strptime(raw_time, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = raw_time,
             try_strptime(raw_time, '%Y-%m-%dT%H:%M'), NULL) AS wall
FROM strict_records
WHERE topic = 'weather_data'
