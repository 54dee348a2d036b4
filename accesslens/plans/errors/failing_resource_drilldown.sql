WITH failed AS (
    SELECT *, count(*) OVER (PARTITION BY resource, status, host) AS host_errors
    FROM {{log_requests}}
    JOIN (SELECT resource, place FROM {{top_error_resources}}) USING (resource)
    WHERE status >= 400
)
SELECT resource, status, place, count(*) AS errors, count(DISTINCT host) AS hosts,
       first(host ORDER BY host_errors DESC, host) AS top_host,
       min(request_time) AS first_time, max(request_time) AS last_time,
       arg_min(line, line_id) AS example_line
FROM failed
GROUP BY resource, status, place
