WITH requests AS {{timed_log_requests}}, daily AS (
    SELECT request_time::DATE AS day, metric, metric_key, count(*) AS added
    FROM {{metric_touches}}
    WHERE metric NOT LIKE 'ResCodes%'
    GROUP BY ALL
), days AS (
    SELECT day AS report_day, lag(day) OVER (ORDER BY day) AS day_before
    FROM (SELECT DISTINCT day FROM daily)
), lists AS (
    SELECT report_day, day_before, metric, metric_key, sum(added)::BIGINT AS total,
           row_number() OVER (PARTITION BY report_day, metric
                              ORDER BY sum(added) DESC, metric_key)::INTEGER AS place
    FROM days JOIN daily ON day <= report_day
    GROUP BY report_day, day_before, metric, metric_key
    QUALIFY place <= 10
)
SELECT l.report_day, l.metric, l.metric_key, l.total, l.place, p.place AS previous_place
FROM lists l
LEFT JOIN lists p
  ON p.report_day = l.day_before AND p.metric = l.metric AND p.metric_key = l.metric_key
