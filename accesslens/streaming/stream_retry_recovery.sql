WITH attempts AS (SELECT * FROM {{recorded_requests}} WHERE request_time IS NOT NULL)
SELECT f.topic, f.partition_no, f.msg_offset, f.host, f.resource, f.request_time AS failed_at,
       min(s.request_time) AS recovered_at
FROM attempts f
LEFT JOIN attempts s
  ON s.status < 400 AND s.host = f.host AND s.method = f.method AND s.resource = f.resource
 AND s.request_time > f.request_time AND s.request_time <= f.request_time + INTERVAL 300 SECOND
WHERE f.status BETWEEN 500 AND 599
GROUP BY ALL
