WITH lines AS (
    SELECT file_name, unnest(string_split(csv_text, chr(10))) AS line
    FROM archive_files
    WHERE file_name IN (SELECT file_name FROM archive_commits)
), records AS (
    SELECT file_name,
           [if(cell LIKE '"%',
               regexp_replace(regexp_extract(cell, '^"((?:[^"\\]|\\.?)*)', 1), '\\(["\\])', '\1', 'g'),
               cell)
            FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"\\]|\\.?)*"?|[^,]*)', 1)] AS field
    FROM lines
    WHERE line <> ''
)
SELECT file_name,
       try_cast(field[1] AS DOUBLE) AS timestamp,
       try_cast(field[2] AS DOUBLE) AS temperature,
       try_cast(regexp_extract(field[3], '^-?[0-9]+$') AS INT) AS weathercode,
       try_cast(regexp_extract(field[4], '^-?[0-9]+$') AS INT) AS is_day,
       nullif(field[5], '') AS raw_time,
       try_cast(regexp_extract(field[6], '^-?[0-9]+$') AS BIGINT) AS location_id
FROM records
