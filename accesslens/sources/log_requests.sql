WITH lines AS (SELECT * FROM log_lines), requests AS {{parse_valid}}
SELECT * FROM {{describe_requests}}
