WITH totals AS (SELECT topic, metric, metric_key, total FROM {{compact_metric_store}})
SELECT * FROM {{report}}
