-- The archive, with raw_time as a timestamp where it is a real time in the exact format.
SELECT *, if(strftime(try_strptime(raw_time, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = raw_time,
             try_strptime(raw_time, '%Y-%m-%dT%H:%M'), NULL) AS wall
FROM observations
