-- The recorded requests with the start of their 300-millisecond batch.
SELECT *, time_bucket(INTERVAL 300 MILLISECOND, msg_time, TIMESTAMP '1970-01-01') AS batch_start
FROM {{recorded_requests}}
