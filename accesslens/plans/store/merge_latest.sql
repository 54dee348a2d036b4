SELECT topic, metric, metric_key, coalesce(n.total, o.total) AS total, o.total AS old_total,
       CASE WHEN o.total IS NULL THEN 'inserted'
            WHEN n.total IS NULL THEN 'kept'
            ELSE 'replaced'
       END AS outcome
FROM {{stored_totals}} o FULL JOIN {{compact_metric_store}} n USING (topic, metric, metric_key)
