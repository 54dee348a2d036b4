SELECT topic, metric, metric_key, max(u.seq) AS seq,
       first(u.total ORDER BY u.seq DESC, u.total DESC) AS total, count(DISTINCT u.seq) AS versions
FROM metric_updates u
WHERE u.total IS NOT NULL
GROUP BY topic, metric, metric_key
