WITH hourly AS (
    SELECT resource, date_trunc('hour', request_time) AS hour_start,
           count(*) FILTER (status >= 400) AS errors, count(*) AS requests
    FROM {{timed_log_requests}}
    GROUP BY ALL
)
SELECT resource, hour_start, errors, (sum(errors) OVER w - errors)::BIGINT AS previous_errors,
       requests
FROM hourly
WINDOW w AS (PARTITION BY resource ORDER BY hour_start RANGE INTERVAL 24 HOUR PRECEDING)
QUALIFY errors >= 3 AND 24 * errors >= 5 * previous_errors
