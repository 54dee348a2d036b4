WITH counted AS (
    SELECT date_trunc('hour', request_time) AS hour_start, resource, count(*) AS errors
    FROM {{recorded_requests}}
    WHERE status >= 400 AND request_time IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (PARTITION BY hour_start ORDER BY errors DESC, resource)::INTEGER AS place
FROM counted
QUALIFY place <= 10
