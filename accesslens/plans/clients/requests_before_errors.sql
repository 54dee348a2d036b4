WITH numbered AS (
    SELECT line_id, host, resource, status, epoch(request_time)::BIGINT AS seconds,
           row_number() OVER (ORDER BY request_time, line_id) AS request_no
    FROM {{timed_log_requests}}
), paired AS (
    SELECT e.line_id, s.line_id AS previous_line_id, s.resource AS previous_resource,
           e.seconds - s.seconds AS seconds_before
    FROM numbered e
    ASOF JOIN (SELECT * FROM numbered WHERE status < 400) s
      ON e.host = s.host AND e.request_no > s.request_no
)
SELECT line_id, host, resource, status, previous_line_id, previous_resource, seconds_before
FROM numbered LEFT JOIN (SELECT * FROM paired WHERE seconds_before <= 1800) USING (line_id)
WHERE status >= 400
