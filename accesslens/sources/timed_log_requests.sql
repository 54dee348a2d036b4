SELECT * FROM {{log_requests}} WHERE request_time IS NOT NULL
