WITH summed AS (
    SELECT metric, metric_key, sum(s.total)::BIGINT AS total, count(*) AS topics,
           first(topic ORDER BY s.total DESC, topic) AS top_topic
    FROM {{stored_totals}} s
    GROUP BY metric, metric_key
), totals AS (SELECT 'fleet' AS topic, * FROM summed)
SELECT * EXCLUDE (topic) FROM {{report}}
