WITH paused AS (
    SELECT *, epoch(request_time) - lag(epoch(request_time)) OVER w AS pause,
           row_number() OVER w AS request_no
    FROM {{timed_log_requests}}
    WINDOW w AS (PARTITION BY host ORDER BY request_time, line_id)
), numbered AS (
    SELECT *,
           count(*) FILTER (pause > 1800) OVER (PARTITION BY host ORDER BY request_no) AS session_no
    FROM paused
)
SELECT host, min(request_time) AS started_at, max(request_time) AS ended_at, count(*) AS requests,
       count(*) FILTER (status >= 400) AS errors, arg_min(resource, request_no) AS entry_resource,
       arg_max(resource, request_no) AS exit_resource,
       arg_max(status, request_no) >= 400 AS ended_in_error
FROM numbered
GROUP BY host, session_no
