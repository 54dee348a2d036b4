WITH hourly AS (
    SELECT date_trunc('hour', request_time) AS hour_start, status FROM {{timed_log_requests}}
), hours AS (
    SELECT unnest(range(day, day + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT hour_start::DATE::TIMESTAMP AS day FROM hourly)
), counted AS (
    SELECT hour_start, count(status) AS requests, count(*) FILTER (status >= 400) AS errors,
           count(*) FILTER (status BETWEEN 400 AND 499) AS errors_4xx,
           count(*) FILTER (status BETWEEN 500 AND 599) AS errors_5xx
    FROM hours LEFT JOIN hourly USING (hour_start)
    GROUP BY hour_start
)
SELECT *, errors / nullif(requests, 0) AS error_rate,
       sum(errors) OVER last_24h / nullif(sum(requests) OVER last_24h, 0) AS error_rate_24h,
       (sum(errors) OVER (ORDER BY hour_start))::BIGINT AS errors_so_far
FROM counted
WINDOW last_24h AS (ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
