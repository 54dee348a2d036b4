SELECT line_id, file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS file_line_no,
       row_number() OVER (ORDER BY file_name, line_id) AS line_no
FROM log_lines
