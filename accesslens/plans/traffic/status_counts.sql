SELECT status, count(*) AS requests FROM {{log_requests}} GROUP BY status
