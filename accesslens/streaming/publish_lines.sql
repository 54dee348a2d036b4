SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no,
       'rawLogs' AS topic, coalesce(line, '') AS line
FROM log_lines
