SELECT row_number() OVER (ORDER BY file_name, line_id) AS line_no, line_id, file_name, line
FROM log_lines
QUALIFY line_no <= 5000
