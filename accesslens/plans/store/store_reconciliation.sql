SELECT topic, metric,
       count(*) FILTER (s.total = m.total) AS equal_keys,
       count(*) FILTER (s.total < m.total) AS behind_keys,
       count(*) FILTER (s.total > m.total) AS ahead_keys,
       count(*) FILTER (s.total IS NULL) AS missing_keys,
       count(*) FILTER (m.total IS NULL) AS store_only_keys,
       min(seq) FILTER (s.total IS DISTINCT FROM m.total) AS replay_from
FROM {{stored_totals}} s FULL JOIN {{latest_totals}} m USING (topic, metric, metric_key)
GROUP BY ALL
