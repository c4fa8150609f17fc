WITH listing AS (
    SELECT file_name, batch_id, size_bytes AS logged_bytes, strlen(csv_text) AS actual_bytes, csv_text
    FROM archive_files FULL JOIN (SELECT DISTINCT * FROM archive_commits) USING (file_name)
)
SELECT file_name,
       CASE WHEN batch_id IS NULL THEN 'uncommitted'
            WHEN actual_bytes IS NULL THEN 'missing'
            WHEN actual_bytes <> logged_bytes THEN 'altered'
            WHEN actual_bytes = 0 THEN 'empty' ELSE 'ok' END AS status,
       batch_id, logged_bytes, actual_bytes,
       if(batch_id IS NULL AND actual_bytes > 0,
          min(file_name) FILTER (batch_id IS NOT NULL) OVER (PARTITION BY csv_text), NULL) AS copy_of
FROM listing
