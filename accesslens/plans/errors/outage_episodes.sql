WITH ordered AS (
    SELECT *, count(*) FILTER (status NOT BETWEEN 500 AND 599) OVER w AS run,
           row_number() OVER w AS request_no, lead(request_time) OVER w AS next_time
    FROM {{timed_log_requests}}
    WINDOW w AS (PARTITION BY resource ORDER BY request_time, line_id)
)
SELECT resource, arg_min(line_id, request_no) AS first_line_id, min(request_time) AS started_at,
       max(request_time) AS last_failure_at, count(*) AS failures, count(DISTINCT host) AS hosts,
       arg_max_null(next_time, request_no) AS ended_at
FROM ordered
WHERE status BETWEEN 500 AND 599
GROUP BY resource, run
HAVING failures >= 3
