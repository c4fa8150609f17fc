-- uses: strict_records
SELECT * REPLACE (nullif(regexp_replace(raw_time, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS raw_time)
FROM strict_records
