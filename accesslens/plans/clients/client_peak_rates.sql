WITH spans AS (
    SELECT host, count(*) OVER (PARTITION BY host) AS requests, request_time AS peak_start,
           count(*) OVER span AS peak_requests,
           count(*) FILTER (status >= 400) OVER span AS peak_errors,
           count(DISTINCT resource) OVER span AS peak_resources
    FROM {{timed_log_requests}}
    WINDOW span AS (
        PARTITION BY host ORDER BY request_time
        RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING
    )
)
SELECT * FROM spans
QUALIFY row_number() OVER (PARTITION BY host ORDER BY peak_requests DESC, peak_start) = 1
