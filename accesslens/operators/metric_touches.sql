-- The rows of `requests`, once for each metric that counts them.
SELECT 'ResCodesAll' AS metric, status::VARCHAR AS metric_key, * FROM requests
UNION ALL SELECT 'ResCodes4xx', status::VARCHAR, * FROM requests WHERE status BETWEEN 400 AND 499
UNION ALL SELECT 'ResCodes5xx', status::VARCHAR, * FROM requests WHERE status BETWEEN 500 AND 599
UNION ALL SELECT 'IpAddress', host, * FROM requests
UNION ALL SELECT 'Resources', resource, * FROM requests
UNION ALL SELECT 'ResourcesErrors', resource, * FROM requests WHERE status >= 400
