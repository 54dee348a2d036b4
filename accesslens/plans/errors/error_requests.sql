SELECT line_id, file_name, host, request_time, method, resource, status,
       CASE WHEN status < 500 THEN '4xx'
            WHEN status < 600 THEN '5xx'
            ELSE 'other'
       END AS error_class
FROM {{log_requests}}
WHERE status >= 400
