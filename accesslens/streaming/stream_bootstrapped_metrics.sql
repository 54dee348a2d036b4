WITH totals AS (
    SELECT 'analyzedData' AS topic, metric, metric_key, coalesce(a.total, 0) AS archived,
           coalesce(a.total, 0) + coalesce(s.total, 0) AS total
    FROM {{all_metrics}} a FULL JOIN {{recorded_metrics}} s USING (metric, metric_key)
)
SELECT * EXCLUDE (topic) FROM {{report}}
