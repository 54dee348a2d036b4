WITH requests AS (SELECT * FROM request_archive WHERE is_valid AND COLUMNS(*) IS NOT NULL)
SELECT * FROM {{describe_requests}}
