-- uses: read_csv_archive
SELECT if(strftime(try_strptime(raw_time, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = raw_time,
          try_strptime(raw_time, '%Y-%m-%dT%H:%M')::DATE, NULL) AS obs_date,
       count(*) AS records,
       count(DISTINCT file_name) AS source_files,
       count(DISTINCT location_id) AS locations,
       min(temperature) FILTER (temperature BETWEEN -90 AND 60) AS min_temperature,
       max(temperature) FILTER (temperature BETWEEN -90 AND 60) AS max_temperature
FROM read_csv_archive
GROUP BY ALL
