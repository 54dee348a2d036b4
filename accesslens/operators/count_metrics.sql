-- The six metrics over `requests`.
SELECT metric, metric_key, count(*) AS total FROM {{metric_touches}} GROUP BY ALL
