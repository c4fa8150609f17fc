-- uses: read_csv_archive, weather_records, ingest_responses
WITH records AS (
    SELECT 1 AS source, location_id, raw_time, timestamp AS ingest_ts, temperature, weathercode, is_day
    FROM read_csv_archive
    UNION ALL
    SELECT 2, location_id, raw_time, ingest_ts, temperature, weathercode, is_day FROM observations
    UNION ALL
    SELECT 3, location_id, raw_time, timestamp, temperature, weathercode, is_day FROM weather_records
    UNION ALL
    SELECT 4, location_id, raw_time, timestamp, temperature, weathercode, is_day FROM ingest_responses
)
SELECT location_id, raw_time, ingest_ts, temperature, weathercode, is_day,
       array_to_string(list_select(['csv', 'archive', 'topic', 'log'], list_sort(list_distinct(
           list(source) OVER (PARTITION BY location_id, raw_time)))), ',') AS sources
FROM records
WHERE location_id IS NOT NULL AND isfinite(ingest_ts) AND temperature BETWEEN -90 AND 60
  AND strftime(try_strptime(raw_time, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = raw_time
QUALIFY row_number() OVER (
    PARTITION BY location_id, raw_time
    ORDER BY ingest_ts DESC, temperature DESC, weathercode DESC NULLS LAST, is_day DESC NULLS LAST) = 1
