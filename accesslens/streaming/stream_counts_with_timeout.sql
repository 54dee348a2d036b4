WITH requests AS {{recorded_requests}}, paused AS (
    SELECT metric, metric_key, msg_time,
           epoch_us(msg_time) - lag(epoch_us(msg_time))
               OVER (PARTITION BY metric, metric_key ORDER BY msg_time) AS pause
    FROM {{metric_touches}}
    WHERE metric NOT IN ('ResCodes4xx', 'ResCodes5xx')
), numbered AS (
    SELECT *,
           count(*) FILTER (pause > 300000000)
               OVER (PARTITION BY metric, metric_key ORDER BY msg_time) AS stretch
    FROM paused
)
SELECT metric, metric_key, min(msg_time) AS first_at, max(msg_time) AS last_at, count(*) AS total
FROM numbered
GROUP BY metric, metric_key, stretch
