-- One current entry per registered file name.
SELECT file_name, max(loaded_at) AS loaded_at,
       max(line_count) FILTER (WHERE loaded_at = latest) AS line_count,
       max(registrations) AS registrations
FROM (SELECT *, max(loaded_at) OVER (PARTITION BY file_name) AS latest,
             count(*) OVER (PARTITION BY file_name) AS registrations
      FROM loaded_files)
GROUP BY file_name
