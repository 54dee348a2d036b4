WITH placed AS (
    SELECT status,
           time_bucket(INTERVAL 5 MINUTE, request_time) - to_minutes(unnest([0, 5])) AS window_start
    FROM {{recorded_requests}}
    WHERE request_time BETWEEN msg_time - INTERVAL 1 HOUR AND msg_time + INTERVAL 1 HOUR
)
SELECT window_start, count(*) AS requests, count(*) FILTER (status >= 400) AS errors,
       count(*) FILTER (status BETWEEN 500 AND 599) AS errors_5xx, errors / requests AS error_rate
FROM placed
GROUP BY window_start
