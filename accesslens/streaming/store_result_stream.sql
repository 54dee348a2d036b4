SELECT topic, metric, metric_key, coalesce(m.total, s.total) AS total, seq
FROM {{stored_totals}} s FULL JOIN {{latest_totals}} m USING (topic, metric, metric_key)
