SELECT topic, metric, seq, count(*) AS entries,
       '[' || string_agg('(' || metric_key || ',' || total || ')', ', '
                         ORDER BY total DESC, metric_key) || ']' AS payload
FROM (SELECT topic, metric, seq, metric_key, max(total) AS total FROM metric_updates GROUP BY ALL)
WHERE total IS NOT NULL
GROUP BY topic, metric, seq
