SELECT topic, metric, metric_key, coalesce(n.total, o.total) AS total, seq
FROM {{stored_totals}} o FULL JOIN {{compact_metric_store}} n USING (topic, metric, metric_key)
