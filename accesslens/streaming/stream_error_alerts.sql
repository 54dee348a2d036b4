WITH bad AS (
    SELECT section, time_bucket(INTERVAL 5 MINUTE, request_time) AS opened, count(*) AS requests,
           count(*) FILTER (status BETWEEN 500 AND 599) AS failures
    FROM {{recorded_requests}}
    WHERE request_time IS NOT NULL
    GROUP BY ALL
    HAVING failures >= 3 AND 5 * failures >= requests
), runs AS (
    SELECT *,
           opened - to_minutes(5 * row_number() OVER (PARTITION BY section ORDER BY opened)) AS run
    FROM bad
)
SELECT section, min(opened) AS started_at, max(opened) + INTERVAL 5 MINUTE AS ended_at,
       sum(requests)::BIGINT AS requests, sum(failures)::BIGINT AS failures
FROM runs
GROUP BY section, run
